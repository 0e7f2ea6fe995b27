WITH bars AS (
    SELECT source_id, product_config_id, date_trunc('month', price_date)::DATE AS price_month, count(*) AS day_count,
        arg_min(price_value, price_date) AS open_price, max(price_value) AS high_price, min(price_value) AS low_price,
        arg_max(price_value, price_date) AS close_price, avg(price_value) AS mean_price
    FROM raw_prices WHERE price_value > 0 GROUP BY ALL
)
SELECT b.*, b.mean_price / m.mean_price AS month_ratio, b.mean_price / y.mean_price AS year_ratio
FROM bars b
LEFT JOIN bars m ON m.source_id = b.source_id AND m.product_config_id = b.product_config_id
    AND m.price_month = b.price_month - INTERVAL 1 MONTH
LEFT JOIN bars y ON y.source_id = b.source_id AND y.product_config_id = b.product_config_id
    AND y.price_month = b.price_month - INTERVAL 12 MONTH
