WITH links AS (
    SELECT 'product_configs' AS table_name, column_name, product_config_id AS row_id, missing_id
    FROM product_configs UNPIVOT (missing_id FOR column_name
        IN (source_id, product_id, input_currency_id, input_unit_id, expected_unit_id, location_id))
    UNION ALL SELECT 'raw_prices', column_name, raw_data_id, missing_id
    FROM raw_prices UNPIVOT (missing_id FOR column_name IN (source_id, product_config_id))
    UNION ALL SELECT 'standard_prices', column_name, standard_id, missing_id
    FROM standard_prices UNPIVOT (missing_id FOR column_name
        IN (source_id, product_id, location_id, unit_id, raw_data_id))
    UNION ALL SELECT 'exchange_rates', column_name, rate_id, missing_id
    FROM exchange_rates UNPIVOT (missing_id FOR column_name IN (from_currency_id, to_currency_id))
    UNION ALL SELECT 'units', 'base_unit_id', unit_id, base_unit_id FROM units WHERE base_unit_id IS NOT NULL
), ids(kind, id) AS (
    SELECT 'source', source_id FROM sources UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'location', location_id FROM locations UNION ALL SELECT 'unit', unit_id FROM units
    UNION ALL SELECT 'currency', currency_id FROM currencies
    UNION ALL SELECT 'config', product_config_id FROM product_configs
    UNION ALL SELECT 'data', raw_data_id FROM raw_prices
)
SELECT * FROM links ANTI JOIN ids ON id = missing_id AND kind = string_split(column_name, '_')[-2]
