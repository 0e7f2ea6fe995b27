-- uses: page_price_rows, page_table_cells, page_columns, product_config_map
WITH nearby AS (
    SELECT page_id, fetched_at, page_date + unnest(range(-31, 32))::INT AS other_date FROM landed_pages
), cells AS (
    SELECT page_id, fetched_at, table_ix, row_ix, col_ix, source_id, $key(product) AS product_key,
        other_date AS price_date, regexp_replace(cell_text, '[, ]', '', 'g') AS digits
    FROM page_price_rows JOIN page_table_cells USING (page_id, table_ix, row_ix)
    JOIN page_columns USING (page_id, col_ix) JOIN nearby USING (page_id)
    WHERE month_day = strftime(other_date, '%m-%d') AND other_date <> page_price_rows.price_date
)
SELECT source_id, product_config_id, price_date, try_cast($number(digits) AS DECIMAL(18, 4)) AS price_value, page_id
FROM cells JOIN product_config_map USING (source_id, product_key)
ANTI JOIN raw_prices USING (source_id, product_config_id, price_date)
WHERE price_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_id, product_config_id, price_date ORDER BY fetched_at, page_id, table_ix, row_ix, col_ix
) = 1
