-- uses: daily_price_extract, valid_page_prices, price_page_status, extraction_windows
WITH page_rows AS (
    SELECT r.source_id, m.product_config_id IS NOT NULL AS matched, v.price IS NOT NULL AS sound
    FROM page_price_rows r JOIN extraction_windows w ON w.source_id = r.source_id
    LEFT JOIN product_config_map m ON m.source_id = r.source_id AND m.product_key = $key(r.product)
    LEFT JOIN valid_page_prices v USING (page_id, table_ix, row_ix)
    WHERE r.price_date BETWEEN start_date AND end_date
), counts AS (
    SELECT source_id, day_count::BIGINT AS planned_days,
        day_count - (
            SELECT count(DISTINCT page_date) FROM price_page_status p
            WHERE p.source_id = w.source_id AND status = 'ok' AND page_date BETWEEN start_date AND end_date
        ) AS missing_days,
        (SELECT count(*) FROM page_rows r WHERE r.source_id = w.source_id AND NOT matched) AS unknown_product,
        (SELECT count(*) FROM page_rows r WHERE r.source_id = w.source_id AND matched AND NOT sound) AS bad_price,
        (SELECT count(*) FROM daily_price_extract e WHERE e.source_id = w.source_id) AS inserted,
        (SELECT count(*) FROM page_rows r WHERE r.source_id = w.source_id AND sound) AS sound_rows
    FROM extraction_windows w
)
SELECT * EXCLUDE (sound_rows), sound_rows - inserted AS duplicates FROM counts
