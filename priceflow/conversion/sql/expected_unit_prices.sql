-- uses: unit_conversion_closure
WITH judged AS (
    SELECT raw_data_id, expected_unit_id, price_value::DOUBLE / input_quantity::DOUBLE AS per_input,
        i.per_root AS input_per_root, e.per_root AS expected_per_root,
        CASE WHEN input_quantity <= 0 THEN 'bad_quantity' WHEN input_unit_id = expected_unit_id THEN 'same_unit'
            WHEN i.root_unit_id = e.root_unit_id THEN 'converted' ELSE 'no_conversion' END AS status
    FROM raw_prices JOIN product_configs USING (product_config_id)
    LEFT JOIN unit_conversion_closure i ON i.unit_id = input_unit_id
    LEFT JOIN unit_conversion_closure e ON e.unit_id = expected_unit_id
)
SELECT raw_data_id, expected_unit_id, status, CASE status WHEN 'same_unit' THEN per_input
    WHEN 'converted' THEN per_input * input_per_root / expected_per_root END AS unit_price
FROM judged
