-- uses: checked_feed
SELECT source_id, date_trunc('hour', scraped_at) AS window_start, count(*) AS feed_rows,
    count(*) FILTER (rejection IS NULL) AS valid_rows, count(*) FILTER (rejection = 'bad_date') AS bad_date,
    count(*) FILTER (rejection = 'unknown_product') AS unknown_product,
    count(*) FILTER (rejection = 'bad_price') AS bad_price
FROM checked_feed GROUP BY ALL
