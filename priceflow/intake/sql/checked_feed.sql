-- uses: product_config_map
WITH bare AS (
    SELECT DISTINCT *, regexp_replace(price_value, '[, ]', '', 'g') AS digits, $trim(price_date) AS day
    FROM price_feed
), typed AS (
    SELECT seq, source_id, scraped_at, product_category, $key(product) AS product_key,
        try_cast($number(digits) AS DECIMAL(18, 4)) AS price_value,
        CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_cast(day AS TIMESTAMP)::DATE END AS price_date
    FROM bare
)
SELECT typed.*, product_config_id,
    CASE WHEN price_date IS NULL THEN 'bad_date' WHEN product_config_id IS NULL THEN 'unknown_product'
        WHEN price_value IS NULL THEN 'bad_price' END AS rejection
FROM typed LEFT JOIN product_config_map USING (source_id, product_key)
