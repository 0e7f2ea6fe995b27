WITH prices AS (
    SELECT *, max(price_date) OVER (PARTITION BY source_id, product_config_id) AS latest
    FROM raw_prices WHERE price_date <= DATE '2025-06-30'
)
SELECT p.source_id, product_config_id, product_name, currency_code, unit_code, input_quantity,
    latest AS price_date, arg_max(price_value, p.price_date) AS price_value,
    arg_max(price_value, p.price_date) FILTER (p.price_date <= latest - 7) AS price_7d,
    arg_max(price_value, p.price_date) FILTER (p.price_date <= latest - 30) AS price_30d,
    arg_max(price_value, p.price_date) FILTER (p.price_date <= latest - 365) AS price_365d
FROM prices p JOIN product_configs USING (product_config_id) LEFT JOIN products USING (product_id)
LEFT JOIN currencies ON currency_id = input_currency_id LEFT JOIN units ON unit_id = input_unit_id
WHERE upload_on_pr GROUP BY ALL
