-- uses: checked_feed
WITH winners AS (
    SELECT source_id, product_config_id, price_date, max(seq) AS seq, arg_max(price_value, seq) AS new_price
    FROM checked_feed WHERE rejection IS NULL GROUP BY ALL
)
SELECT source_id, product_config_id, price_date, seq, if(price_value IS NULL, 'inserted', 'updated') AS action,
    price_value AS old_price, new_price
FROM winners LEFT JOIN raw_prices USING (source_id, product_config_id, price_date)
WHERE price_value IS DISTINCT FROM new_price
