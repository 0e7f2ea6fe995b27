WITH islands AS (
    SELECT *, max(price_date) OVER (PARTITION BY source_id, product_config_id) AS series_end,
        row_number() OVER (PARTITION BY source_id, product_config_id ORDER BY price_date)
        - row_number() OVER (PARTITION BY source_id, product_config_id, price_value ORDER BY price_date) AS island
    FROM raw_prices
)
SELECT source_id, product_config_id, min(price_date) AS first_date, max(price_date) AS last_date, price_value,
    count(*) AS run_length, bool_or(price_date = series_end) AS ongoing
FROM islands GROUP BY source_id, product_config_id, price_value, island HAVING run_length >= 5
