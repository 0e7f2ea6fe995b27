WITH audited(table_name, column_name, longest) AS (VALUES
    ('price_feed', 'product', 255), ('price_feed', 'product_category', 100), ('price_feed', 'price_value', NULL),
    ('price_feed', 'price_date', NULL), ('config_sheet', 'product_name', 255), ('config_sheet', 'source_name', 255),
    ('config_sheet', 'location_name', 100), ('config_sheet', 'current_currency', 10),
    ('config_sheet', 'current_unit', 50), ('config_sheet', 'current_quantity', NULL),
    ('sources', 'source_name', 255), ('products', 'product_name', 255), ('locations', 'location_name', 100),
    ('locations', 'region', 100), ('units', 'unit_code', 50), ('units', 'description', 255),
    ('currencies', 'currency_code', 10), ('currencies', 'currency_name', 100), ('raw_prices', 'product_category', 100)
), records(table_name, record) AS (
    SELECT 'price_feed', to_json(t) FROM price_feed t UNION ALL SELECT 'config_sheet', to_json(t) FROM config_sheet t
    UNION ALL SELECT 'sources', to_json(t) FROM sources t UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'locations', to_json(t) FROM locations t UNION ALL SELECT 'units', to_json(t) FROM units t
    UNION ALL SELECT 'currencies', to_json(t) FROM currencies t
    UNION ALL SELECT 'raw_prices', to_json(t) FROM raw_prices t
), cells AS (
    SELECT *, record ->> column_name AS cell FROM audited LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, count(record) AS row_count, count(record) - count(cell) AS null_rows,
    count(*) FILTER ($trim(cell) = '') AS empty_rows, count(*) FILTER (length(cell) > longest) AS long_rows,
    max(length(cell))::INT AS max_length
FROM cells GROUP BY ALL
