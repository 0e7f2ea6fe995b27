-- uses: unit_lookup
SELECT raw_data_id, unit_code, si_unit AS final_unit_code,
    price_value::DOUBLE * (input_quantity::DOUBLE / factor) AS si_price_value
FROM raw_prices JOIN sources USING (source_id) JOIN product_configs USING (product_config_id)
LEFT JOIN unit_lookup ON unit_id = input_unit_id
