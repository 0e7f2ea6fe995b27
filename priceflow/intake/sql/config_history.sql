-- uses: checked_sheet
WITH changes AS (
    SELECT * FROM checked_sheet WHERE rejection IS NULL
    QUALIFY (currency_code, input_quantity, upload_on_pr) IS DISTINCT FROM
        lag((currency_code, input_quantity, upload_on_pr))
        OVER (PARTITION BY source_name, product_name, unit_code, location_name ORDER BY uploaded_at, sheet_row)
)
SELECT sheet_row, source_name, product_name, unit_code, location_name, currency_code, input_quantity, upload_on_pr,
    row_number() OVER config::INT AS version_no, uploaded_at AS valid_from, lead(uploaded_at) OVER config AS valid_to
FROM changes
WINDOW config AS (PARTITION BY source_name, product_name, unit_code, location_name ORDER BY uploaded_at, sheet_row)
