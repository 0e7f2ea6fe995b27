WITH latest AS (
    SELECT source_id, max(source_date) AS last_standard_date
    FROM sources LEFT JOIN standard_prices USING (source_id) GROUP BY ALL
)
SELECT s.source_id, last_page_date, last_raw_date, last_standard_date,
    (DATE '2025-06-30' - last_standard_date)::INT AS days_behind, pending_rows, failed_fetches
FROM latest s, LATERAL (
    SELECT max(page_date) FILTER (html IS NOT NULL) AS last_page_date,
        count(*) FILTER (html IS NULL) AS failed_fetches
    FROM landed_pages p WHERE p.source_id = s.source_id AND page_kind = 'price'
), LATERAL (
    SELECT max(price_date) AS last_raw_date,
        count(*) FILTER ((price_date > last_standard_date) IS NOT FALSE) AS pending_rows
    FROM raw_prices r WHERE r.source_id = s.source_id
)
