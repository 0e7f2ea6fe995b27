-- uses: page_price_rows, product_config_map
SELECT page_id, fetched_at, table_ix, row_ix, r.source_id, product_config_id, price_date, product_category,
    try_cast($number(digits) AS DECIMAL(18, 4)) AS price
FROM (SELECT *, regexp_replace(price_value, '[, ]', '', 'g') AS digits FROM page_price_rows) r
JOIN product_config_map m ON m.source_id = r.source_id AND product_key = $key(product)
JOIN landed_pages USING (page_id)
WHERE price IS NOT NULL
