-- uses: checked_sheet
WITH stored AS (
    SELECT source_name, product_name, input_unit_id AS unit_id, location_id
    FROM product_configs JOIN sources USING (source_id) JOIN products USING (product_id)
), inserted AS (
    SELECT sheet_row, source_name, product_name, location_id, currency_id AS input_currency_id,
        unit_id AS input_unit_id, unit_id AS expected_unit_id, input_quantity, upload_on_pr
    FROM checked_sheet ANTI JOIN stored USING (source_name, product_name, unit_id, location_id)
    WHERE rejection IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_name, product_name, unit_id, location_id ORDER BY sheet_row) = 1
)
SELECT sheet_row, coalesce(rejection, if(inserted.source_name IS NULL, 'duplicate', 'inserted')) AS outcome,
    inserted.* EXCLUDE (sheet_row)
FROM checked_sheet LEFT JOIN inserted USING (sheet_row)
