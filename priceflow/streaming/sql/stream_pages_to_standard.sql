-- uses: valid_page_prices, standard_terms
WITH new_raw AS (
    SELECT * FROM valid_page_prices ANTI JOIN raw_prices USING (source_id, product_config_id, price_date)
    QUALIFY row_number() OVER (
        PARTITION BY source_id, product_config_id, price_date ORDER BY page_id, table_ix, row_ix
    ) = 1
)
SELECT r.source_id, product_config_id, price_date AS source_date, product_id, location_id, quantity, unit_id,
    price AS price_usd, page_id
FROM new_raw r JOIN standard_terms t USING (product_config_id)
ANTI JOIN standard_prices s ON s.source_id = r.source_id AND s.product_id = t.product_id
    AND s.location_id IS NOT DISTINCT FROM t.location_id AND s.source_date = price_date
