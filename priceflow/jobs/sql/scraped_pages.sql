-- uses: extraction_windows
-- The page that each planned day gets from the first of its three recorded tries to succeed.
WITH requests AS (
    SELECT source_id, if(upper(method) = 'POST', 'POST', 'GET') AS method,
        coalesce(if(basis = 'default', first_date, NULL), start_date) AS first_day,
        unnest(generate_series(first_day, end_date, INTERVAL 1 DAY))::DATE AS page_date,
        replace(web_config.base_url, 'REPLACEDATEHERE', strftime(page_date, '%Y-%m%d')) AS url
    FROM extraction_windows JOIN sources USING (source_id) LEFT JOIN site_settings USING (source_id)
), tries AS (
    FROM recorded_responses WHERE try_no BETWEEN 1 AND 3
    QUALIFY response_id = max(response_id) OVER (PARTITION BY method, url, try_no)
)
SELECT row_number() OVER (ORDER BY source_id, page_date) AS page_id, 'price' AS page_kind, source_id, page_date,
    NULL AS fetched_at, arg_min(coalesce(body, ''), try_no) AS html
FROM requests JOIN tries USING (method, url) WHERE http_status NOT BETWEEN 400 AND 599
GROUP BY source_id, page_date
