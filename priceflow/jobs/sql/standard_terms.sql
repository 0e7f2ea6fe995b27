-- uses: standard_units
SELECT product_config_id, product_id, location_id, nullif(input_quantity, 0) AS quantity, unit_id,
    input_quantity::DOUBLE / factor AS si_quantity
FROM product_configs JOIN standard_units USING (input_unit_id)
