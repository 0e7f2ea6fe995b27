-- uses: checked_feed, config_sheet_load
WITH receivers AS (
    SELECT source_id, $key(product_name) AS product_key, max(sheet_row) AS sheet_row
    FROM config_sheet_load JOIN sources USING (source_name) GROUP BY ALL
)
SELECT source_id, product_key, price_date, min(seq) AS seq, arg_min(price_value, seq) AS price_value, sheet_row
FROM checked_feed JOIN receivers USING (source_id, product_key)
WHERE rejection = 'unknown_product' AND price_value IS NOT NULL GROUP BY ALL
