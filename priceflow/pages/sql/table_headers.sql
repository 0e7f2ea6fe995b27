-- uses: data_rows
SELECT page_id, table_ix, header_row_ix, headers, count(*) AS data_rows, max(len(cells))::INT AS widest,
    widest <> len(headers) AS ragged
FROM data_rows GROUP BY page_id, table_ix, header_row_ix, headers
