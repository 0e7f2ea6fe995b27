-- uses: page_table_cells
WITH cells AS (
    SELECT *, $number(cell_text)::DOUBLE AS figure FROM page_table_cells
), gathered AS (
    SELECT page_id, table_ix, row_ix, from_code, to_code,
        regexp_split_to_array(max(cell_text) FILTER (header = 'Date'), '[\p{Z}\s]+')[2:] AS words,
        max(figure) FILTER (header = 'Average') AS average,
        max(figure) FILTER (header = 'Min') AS low,
        max(figure) FILTER (header = 'Max') AS high,
        bool_or(header IN ('Average', 'Min', 'Max') AND cell_text IS NOT NULL
            AND isfinite(figure) IS NOT TRUE) AS unreadable
    FROM cells JOIN landed_pages USING (page_id) WHERE page_kind = 'rate' GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(array_to_string(words, ' '), '\d\d? [A-Za-z]+ \d{4}')
            THEN try_strptime(array_to_string(words, ' '), '%d %B %Y')::DATE END AS rate_date,
        CASE WHEN rate_date IS NULL THEN 'bad_date' WHEN unreadable THEN 'bad_number'
            WHEN average IS NULL THEN 'no_average' ELSE 'ok' END AS outcome
    FROM gathered
)
SELECT page_id, table_ix, row_ix, from_code, to_code, rate_date, if(outcome = 'ok', average, NULL) AS average_rate,
    if(outcome = 'ok', low, NULL) AS min_rate, if(outcome = 'ok', high, NULL) AS max_rate, outcome
FROM judged
