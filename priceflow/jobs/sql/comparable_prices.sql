-- uses: usd_prices, unit_conversion_closure
SELECT raw_data_id, r.source_id, product_id, location_id, price_date, root_unit_id,
    usd_price / input_quantity::DOUBLE * per_root AS usd_per_unit
FROM usd_prices JOIN raw_prices r USING (raw_data_id) JOIN product_configs USING (product_config_id)
JOIN unit_conversion_closure ON unit_id = input_unit_id
WHERE usd_price > 0 AND input_quantity > 0 AND status = 'ok'
