-- uses: extraction_windows
WITH requests AS (
    SELECT source_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS request_date,
        replace(web_config.base_url, 'REPLACEDATEHERE', strftime(request_date, '%Y-%m%d')) AS url
    FROM extraction_windows JOIN sources USING (source_id)
)
SELECT r.source_id, request_date, r.url, count(p.page_id) AS fetches,
    first(p.page_id ORDER BY fetched_at DESC, p.page_id DESC) FILTER (html IS NOT NULL) AS page_id,
    CASE WHEN r.url IS NULL THEN 'no_url' WHEN count(html) > 0 THEN 'landed'
        WHEN fetches > 0 THEN 'failed' ELSE 'missing' END AS status
FROM requests r LEFT JOIN landed_pages p ON p.url = r.url GROUP BY r.source_id, request_date, r.url
