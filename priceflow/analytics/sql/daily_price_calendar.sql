WITH days AS (
    SELECT source_id, product_config_id,
        unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM raw_prices GROUP BY source_id, product_config_id
)
SELECT d.*, price_value, (calendar_date - price_date)::INT AS age_days
FROM days d ASOF JOIN raw_prices r
    ON r.source_id = d.source_id AND r.product_config_id = d.product_config_id AND calendar_date >= price_date
