-- uses: data_rows, page_columns
SELECT page_id, table_ix, row_ix, col_ix, header, cells[list_position(headers, header)] AS cell_text
FROM data_rows JOIN page_columns USING (page_id) WHERE NOT page_ragged
