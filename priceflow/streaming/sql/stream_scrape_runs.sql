WITH pauses AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY source_id ORDER BY scraped_at) + INTERVAL 30 MINUTE
        AS after_pause
    FROM (SELECT DISTINCT * FROM price_feed)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY source_id ORDER BY scraped_at) AS run_no FROM pauses
)
SELECT source_id, min(scraped_at) AS run_start, max(scraped_at) AS run_end, count(*) AS feed_rows,
    count(DISTINCT nullif($key(product), '')) AS product_count
FROM numbered GROUP BY source_id, run_no
