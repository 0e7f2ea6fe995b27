WITH keys(table_name, parts) AS (
    SELECT 'sources', [source_name] FROM sources
    UNION ALL SELECT 'products', [product_name] FROM products
    UNION ALL SELECT 'locations', [location_name] FROM locations
    UNION ALL SELECT 'units', [unit_code] FROM units
    UNION ALL SELECT 'currencies', [currency_code] FROM currencies
    UNION ALL SELECT 'exchange_rates', [rate_date::TEXT, from_currency_id::TEXT, to_currency_id::TEXT]
        FROM exchange_rates
    UNION ALL SELECT 'product_configs', [source_id, product_id, input_unit_id, location_id]::TEXT[]
        FROM product_configs
    UNION ALL SELECT 'raw_prices', [source_id::TEXT, price_date::TEXT, product_config_id::TEXT] FROM raw_prices
    UNION ALL SELECT 'standard_prices', [source_id::TEXT, product_id::TEXT, location_id::TEXT, source_date::TEXT]
        FROM standard_prices
), numbered AS (
    SELECT table_name, parts, row_number() OVER (PARTITION BY table_name, parts) AS exact_no,
        row_number() OVER (PARTITION BY table_name, [$key(part) FOR part IN parts]) AS loose_no
    FROM keys
), audited AS (
    SELECT unnest(['sources', 'products', 'locations', 'units', 'currencies', 'exchange_rates',
        'product_configs', 'raw_prices', 'standard_prices']) AS table_name
)
SELECT table_name, count(parts) AS row_count,
    count(*) FILTER (exact_no = 2 AND list_count(parts) = len(parts)) AS strict_keys,
    count(*) FILTER (loose_no = 2) AS loose_keys, count(*) FILTER (loose_no > 1) AS loose_extra_rows
FROM audited LEFT JOIN numbered USING (table_name) GROUP BY ALL
