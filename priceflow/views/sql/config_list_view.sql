SELECT product_config_id, source_name, product_name, input_quantity, currency_code, unit_code, location_name,
    c.last_update, concat_ws(' - ', product_name, location_name, unit_code, input_quantity) AS label
FROM product_configs c LEFT JOIN sources USING (source_id) LEFT JOIN products USING (product_id)
LEFT JOIN locations USING (location_id) LEFT JOIN currencies ON currency_id = input_currency_id
LEFT JOIN units ON unit_id = input_unit_id
