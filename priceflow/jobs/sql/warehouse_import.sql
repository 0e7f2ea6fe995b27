-- uses: orphan_reference_audit, unique_key_audit
WITH bad_configs AS (
    SELECT row_id FROM orphan_reference_audit WHERE table_name = 'product_configs'
), bad_raw AS (
    SELECT row_id FROM orphan_reference_audit WHERE table_name = 'raw_prices'
    UNION SELECT raw_data_id FROM raw_prices WHERE product_config_id IN (FROM bad_configs)
), quarantined AS (
    SELECT table_name, row_id FROM orphan_reference_audit WHERE table_name <> 'units'
    UNION SELECT 'raw_prices', row_id FROM bad_raw
    UNION SELECT 'standard_prices', standard_id FROM standard_prices WHERE raw_data_id IN (FROM bad_raw)
)
SELECT table_name, CASE table_name WHEN 'product_configs' THEN 'input' WHEN 'raw_prices' THEN 'raw_data'
        WHEN 'standard_prices' THEN 'transformed' ELSE 'metadata' END AS namespace_name,
    row_count AS rows_read, row_count - count(row_id) AS rows_loaded, count(row_id) AS rows_quarantined
FROM unique_key_audit LEFT JOIN quarantined USING (table_name) GROUP BY table_name, row_count
