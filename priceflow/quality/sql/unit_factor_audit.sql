-- uses: unit_lookup, standard_units, unit_conversion_closure
SELECT l.unit_id, unit_code, l.factor AS listed_factor,
    if(own.root_unit_id = si.root_unit_id, own.per_root / si.per_root, NULL) AS chained_factor,
    CASE WHEN chained_factor IS NULL THEN 'no_chain' WHEN abs(chained_factor / listed_factor - 1) <= 0.001 THEN 'agrees'
        WHEN abs(chained_factor * listed_factor - 1) <= 0.001 THEN 'inverted' ELSE 'differs' END AS verdict,
    (SELECT count(*) FROM raw_prices JOIN product_configs c USING (product_config_id)
        WHERE c.input_unit_id = l.unit_id) AS price_count
FROM unit_lookup l JOIN unit_conversion_closure own USING (unit_id)
LEFT JOIN standard_units s ON s.input_unit_id = l.unit_id
LEFT JOIN unit_conversion_closure si ON si.unit_id = s.unit_id
WHERE l.factor IS NOT NULL
