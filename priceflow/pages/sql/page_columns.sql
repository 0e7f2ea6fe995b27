-- uses: table_headers
WITH printed AS (
    SELECT page_id, table_ix, unnest(headers) AS header, generate_subscripts(headers, 1) AS pos,
        bool_or(ragged) OVER (PARTITION BY page_id) AS page_ragged
    FROM table_headers
), distinct_headers AS (
    SELECT page_id, page_ragged, header, regexp_replace(header, '[%()]', '', 'g') AS bare,
        min([table_ix, pos]) AS first_seen
    FROM printed GROUP BY ALL
)
SELECT page_id, page_ragged, header,
    (row_number() OVER (PARTITION BY page_id ORDER BY first_seen) - 1)::INT AS col_ix,
    CASE WHEN regexp_full_match($trim(bare), '\d\d?-\d\d?')
        THEN strftime(try_cast('2024-' || $trim(bare) AS DATE), '%m-%d') END AS month_day
FROM distinct_headers
