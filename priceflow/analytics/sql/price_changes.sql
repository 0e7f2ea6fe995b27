SELECT raw_data_id, lag(price_date) OVER series AS previous_date, lag(price_value) OVER series AS previous_price,
    (price_value::DECIMAL(19, 4) - previous_price)::DECIMAL(19, 4) AS price_change,
    100 * price_change::DOUBLE / nullif(previous_price, 0)::DOUBLE AS change_pct
FROM raw_prices WINDOW series AS (PARTITION BY source_id, product_config_id ORDER BY price_date)
