WITH cells AS (
    SELECT sheet_row, uploaded_at, $trim(product_name) AS product_name, $trim(source_name) AS source_name,
        $trim(location_name) AS location_name, $trim(current_currency) AS currency_code,
        $trim(current_unit) AS unit_code, try_cast($number(current_quantity) AS DECIMAL(18, 4)) AS input_quantity,
        coalesce($key(upload_on_pr) = 'true', false) AS upload_on_pr
    FROM config_sheet
)
SELECT cells.*, location_id, currency_id, unit_id,
    CASE WHEN input_quantity IS NULL THEN 'bad_quantity'
        WHEN ('' NOT IN (product_name, source_name, location_name, currency_code, unit_code)) IS NOT TRUE
            THEN 'blank_field'
        WHEN location_id IS NULL THEN 'unknown_location' WHEN currency_id IS NULL THEN 'unknown_currency'
        WHEN unit_id IS NULL THEN 'unknown_unit' END AS rejection
FROM cells LEFT JOIN locations USING (location_name) LEFT JOIN currencies USING (currency_code)
LEFT JOIN units USING (unit_code)
