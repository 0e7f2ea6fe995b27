WITH bases AS (
    SELECT source_id, web_config,
        (SELECT max(source_date) FROM standard_prices p WHERE p.source_id = s.source_id) AS high_water
    FROM sources s
)
SELECT source_id,
    CASE WHEN web_config.start_date IS NOT NULL THEN 'web_config'
        WHEN high_water IS NOT NULL THEN 'high_water' ELSE 'default' END AS basis,
    high_water,
    coalesce(web_config.start_date::DATE, high_water, DATE '2025-01-01') AS start_date,
    coalesce(if(basis = 'web_config', web_config.end_date::DATE, NULL), DATE '2025-06-30') AS end_date,
    greatest(end_date - start_date + 1, 0)::INT AS day_count
FROM bases
