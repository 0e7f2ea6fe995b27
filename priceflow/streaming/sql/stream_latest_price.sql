-- uses: checked_feed
SELECT source_id, product_config_id, price_date, seq, price_value,
    max(scraped_at) OVER (PARTITION BY source_id, product_config_id) AS last_scraped_at
FROM checked_feed WHERE rejection IS NULL
QUALIFY row_number() OVER (PARTITION BY source_id, product_config_id ORDER BY price_date DESC, seq) = 1
