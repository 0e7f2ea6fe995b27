-- uses: html_table_rows, price_headers
WITH headed AS (
    SELECT page_id, page_kind, table_ix, min(row_ix) AS header_row_ix, arg_min(cells, row_ix) AS headers
    FROM html_table_rows JOIN landed_pages USING (page_id) JOIN price_headers USING (page_id)
    WHERE list_has_any([lower(cell) FOR cell IN cells], CASE page_kind
        WHEN 'price' THEN [lower(product_header), lower(category_header)]
        WHEN 'rate' THEN ['date', '%', 'min', 'average', 'max', 'first', 'last'] END)
    GROUP BY ALL
)
SELECT * FROM headed JOIN html_table_rows USING (page_id, table_ix)
WHERE row_ix > header_row_ix AND len(cells) > 0 AND (page_kind = 'rate' OR array_to_string(cells, '') <> '')
