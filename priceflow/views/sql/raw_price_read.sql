SELECT raw_data_id, price_date, price_value::DOUBLE AS price_value, product_category, product_config_id,
    input_currency_id, currency_code AS expected_currency_code, input_unit_id, unit_code AS expected_unit_code,
    input_quantity::DOUBLE AS input_quantity, location_id
FROM raw_prices JOIN sources USING (source_id) JOIN product_configs USING (product_config_id)
LEFT JOIN currencies ON currency_id = input_currency_id LEFT JOIN units ON unit_id = input_unit_id
WHERE $key(source_name) = 'quorvath board'
