-- uses: checked_feed
WITH batched AS (
    SELECT *, date_trunc('quarter', scraped_at)::DATE AS batch_start FROM checked_feed
), new_keys AS (
    SELECT min(batch_start) AS batch_start
    FROM batched ANTI JOIN raw_prices USING (source_id, product_config_id, price_date)
    WHERE rejection IS NULL GROUP BY source_id, product_config_id, price_date
), batches AS (
    SELECT batch_start, count(*) AS rows_read, count(*) FILTER (rejection IN ('bad_date', 'bad_price')) AS failed,
        (SELECT count(*) FROM new_keys n WHERE n.batch_start = batched.batch_start) AS inserted
    FROM batched GROUP BY batch_start
)
SELECT batch_start, rows_read, inserted, rows_read - inserted - failed AS skipped, failed,
    ((SELECT count(*) FROM raw_prices) + sum(inserted) OVER (ORDER BY batch_start))::BIGINT AS table_rows
FROM batches
