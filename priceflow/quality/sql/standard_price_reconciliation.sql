-- uses: standard_units
SELECT * FROM (
    SELECT standard_id, unnest(CASE
        WHEN s.raw_data_id IS NULL THEN ['no_lineage']
        WHEN r.raw_data_id IS NULL THEN ['raw_missing']
        WHEN c.product_config_id IS NULL THEN ['config_missing']
        ELSE [
            if(s.source_id <> r.source_id, 'source', NULL), if(source_date <> price_date, 'date', NULL),
            if(price_usd <> price_value, 'price', NULL), if(s.product_id <> c.product_id, 'product', NULL),
            if(s.location_id IS DISTINCT FROM c.location_id, 'location', NULL),
            if(quantity IS DISTINCT FROM nullif(input_quantity, 0), 'quantity', NULL),
            if(s.unit_id IS DISTINCT FROM u.unit_id, 'unit', NULL)
        ] END) AS finding, s.raw_data_id
    FROM standard_prices s LEFT JOIN raw_prices r ON r.raw_data_id = s.raw_data_id
    LEFT JOIN product_configs c ON c.product_config_id = r.product_config_id
    LEFT JOIN standard_units u USING (input_unit_id)
) WHERE finding IS NOT NULL
