-- uses: checked_feed
SELECT source_id, product_key, count(*) AS feed_rows, min(price_date) AS first_date, max(price_date) AS last_date,
    product_key IN (SELECT $key(product_name) FROM products) AS in_catalogue
FROM checked_feed WHERE rejection = 'unknown_product' AND product_key <> '' GROUP BY source_id, product_key
