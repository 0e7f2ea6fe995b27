-- uses: standard_terms
SELECT raw_data_id, r.source_id, product_id, product_config_id, location_id, price_date AS source_date, quantity,
    unit_id, price_value AS price_usd, price_value::DOUBLE * si_quantity AS si_price_value
FROM raw_prices r SEMI JOIN sources USING (source_id) JOIN standard_terms t USING (product_config_id)
ANTI JOIN standard_prices s ON s.source_id = r.source_id AND s.product_id = t.product_id
    AND s.location_id IS NOT DISTINCT FROM t.location_id AND s.source_date = price_date
QUALIFY row_number() OVER (PARTITION BY r.source_id, product_id, location_id, price_date ORDER BY raw_data_id) = 1
