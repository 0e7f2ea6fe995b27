-- uses: daily_price_calendar
SELECT source_id, product_config_id, min(calendar_date) AS first_missing, max(calendar_date) AS last_missing,
    count(*) AS missing_days
FROM daily_price_calendar c SEMI JOIN raw_prices r ON r.source_id = c.source_id AND price_date = calendar_date
WHERE age_days > 0 GROUP BY source_id, product_config_id, calendar_date - age_days
