-- uses: valid_page_prices, extraction_windows
SELECT source_id, product_config_id, price_date, price AS price_value, product_category, page_id
FROM valid_page_prices JOIN extraction_windows USING (source_id)
ANTI JOIN raw_prices USING (source_id, product_config_id, price_date)
WHERE price_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (
    PARTITION BY source_id, product_config_id, price_date ORDER BY fetched_at, page_id, table_ix, row_ix
) = 1
