-- uses: unknown_product_backlog, product_config_map
-- DuckDB counts edits in bytes, so each pair's non-ASCII letters are first mapped to control characters.
WITH pairs AS (
    SELECT source_id, b.product_key, m.product_key AS suggested_key, product_config_id,
        array_to_string(list_distinct(regexp_extract_all(b.product_key || m.product_key || 'é', '[^ -~]')), '') AS wide,
        array_to_string([chr(code::INT) FOR code IN range(1, 32)], '') AS narrow,
        levenshtein(translate(b.product_key, wide, narrow), translate(m.product_key, wide, narrow))::INT AS distance
    FROM unknown_product_backlog b JOIN product_config_map m USING (source_id)
    WHERE abs(length(b.product_key) - length(m.product_key)) <= 2
)
SELECT source_id, product_key, suggested_key, product_config_id, distance,
    count(*) OVER (PARTITION BY source_id, product_key) AS candidates
FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY source_id, product_key ORDER BY distance, product_config_id DESC) = 1
