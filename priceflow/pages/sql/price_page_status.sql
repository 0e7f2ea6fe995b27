-- uses: data_rows, page_columns
WITH pages AS (
    SELECT page_id, source_id, page_date, html IS NULL AS failed, bool_or(page_ragged) AS ragged,
        bool_or(header = product_header) AND bool_or(header = category_header) AS required_found,
        arg_min(header, col_ix) FILTER (month_day = strftime(page_date, '%m-%d') AND NOT page_ragged) AS price_label
    FROM landed_pages JOIN price_headers USING (page_id) LEFT JOIN page_columns USING (page_id)
    WHERE page_kind = 'price' GROUP BY ALL
)
SELECT page_id, source_id, page_date,
    CASE WHEN failed THEN 'fetch_failed' WHEN ragged IS NULL THEN 'no_table' WHEN ragged THEN 'ragged'
        WHEN price_label IS NULL THEN 'no_date_column' WHEN NOT required_found THEN 'missing_column'
        ELSE 'ok' END AS status,
    price_label, if(status = 'ok', row_count, 0) AS price_rows
FROM pages LEFT JOIN (SELECT page_id, count(*) AS row_count FROM data_rows GROUP BY ALL) USING (page_id)
