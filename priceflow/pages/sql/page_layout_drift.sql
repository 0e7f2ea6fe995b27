-- uses: table_headers, page_columns
WITH first_tables AS (
    SELECT page_id, arg_min(headers, table_ix) AS headers FROM table_headers GROUP BY ALL
), layouts AS (
    SELECT page_id, string_agg(if(month_day IS NULL, header, '<date>'), '|' ORDER BY pos) AS layout
    FROM (SELECT page_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS pos FROM first_tables)
    JOIN page_columns USING (page_id, header) GROUP BY ALL
)
SELECT page_id, source_id, page_date, lag(page_id) OVER site AS previous_page_id,
    lag(layout) OVER site AS old_layout, layout AS new_layout
FROM layouts JOIN landed_pages USING (page_id)
WHERE page_kind = 'price' AND source_id IS NOT NULL AND page_date IS NOT NULL
WINDOW site AS (PARTITION BY source_id ORDER BY page_date, fetched_at, page_id)
QUALIFY old_layout <> new_layout
