-- uses: rate_page_rows
WITH fetched AS (
    SELECT f.currency_id AS from_currency_id, t.currency_id AS to_currency_id, fetched_at, r.*
    FROM rate_page_rows r JOIN landed_pages USING (page_id)
    JOIN currencies f ON f.currency_code = r.from_code JOIN currencies t ON t.currency_code = r.to_code
    WHERE outcome = 'ok'
)
SELECT from_currency_id, to_currency_id, rate_date, average_rate, min_rate, max_rate, page_id
FROM (FROM fetched UNION ALL BY NAME FROM exchange_rates)
QUALIFY row_number() OVER (PARTITION BY from_currency_id, to_currency_id, rate_date
    ORDER BY fetched_at DESC NULLS LAST, page_id DESC, table_ix DESC, row_ix DESC) = 1
