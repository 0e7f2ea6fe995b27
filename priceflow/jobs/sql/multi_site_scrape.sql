-- uses: scraped_pages as landed_pages, scraped_headers as price_headers, valid_page_prices
SELECT source_id, product_config_id, price_date, price AS price_value, product_category
FROM valid_page_prices ANTI JOIN raw_prices USING (source_id, product_config_id, price_date)
QUALIFY row_number() OVER (PARTITION BY source_id, product_config_id, price_date ORDER BY table_ix, row_ix) = 1
