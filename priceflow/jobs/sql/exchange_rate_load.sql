-- uses: rate_page_rows, rate_request_grid, coded_rates, currency_options
WITH codes AS (
    SELECT currency_code FROM currencies
    UNION SELECT currency_code FROM currency_options WHERE NOT EXISTS (FROM currencies)
), incoming AS (
    SELECT r.* FROM rate_page_rows r JOIN landed_pages USING (page_id, from_code, to_code)
    JOIN rate_request_grid USING (from_code, to_code)
    WHERE outcome = 'ok' AND page_date = window_start AND from_code IN (FROM codes) AND to_code IN (FROM codes)
    QUALIFY row_number() OVER (PARTITION BY from_code, to_code, rate_date
        ORDER BY fetched_at DESC, r.page_id DESC, table_ix DESC, row_ix DESC) = 1
)
SELECT from_code, to_code, rate_date, i.average_rate, i.min_rate, i.max_rate,
    CASE WHEN s.average_rate IS NULL THEN 'inserted'
        WHEN (i.average_rate, i.min_rate, i.max_rate) IS DISTINCT FROM (s.average_rate, s.min_rate, s.max_rate)
        THEN 'updated' ELSE 'unchanged' END AS action
FROM incoming i LEFT JOIN coded_rates s USING (from_code, to_code, rate_date)
UNION ALL
SELECT *, 'kept' FROM coded_rates ANTI JOIN incoming USING (from_code, to_code, rate_date)
