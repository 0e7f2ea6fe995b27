-- uses: price_page_status, page_table_cells
SELECT page_id, table_ix, row_ix, source_id,
    max(cell_text) FILTER (header = product_header) AS product,
    max(cell_text) FILTER (header = category_header) AS product_category,
    max(cell_text) FILTER (header = price_label) AS price_value,
    page_date AS price_date
FROM price_page_status JOIN page_table_cells USING (page_id) JOIN price_headers USING (page_id)
WHERE status = 'ok' GROUP BY ALL
