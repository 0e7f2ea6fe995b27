SELECT 'source' AS dimension, source_id AS member_id, source_name AS label, NULL AS detail, last_update FROM sources
UNION ALL SELECT 'product', product_id, product_name, NULL, last_update FROM products
UNION ALL SELECT 'location', location_id, location_name, region, last_update FROM locations
UNION ALL SELECT 'unit', unit_id, unit_code, description, last_update FROM units
UNION ALL SELECT 'currency', currency_id, currency_code, currency_name, last_update FROM currencies
