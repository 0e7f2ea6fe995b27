-- uses: comparable_prices
WITH levels AS (
    SELECT *, unnest(['location', 'region', 'all']) AS level
    FROM comparable_prices LEFT JOIN locations USING (location_id)
)
SELECT product_id, root_unit_id, date_trunc('month', price_date)::DATE AS price_month, level,
    if(level = 'all', '(all)', coalesce(region, '(unknown)')) AS region,
    if(level = 'location', coalesce(location_name, '(unknown)'), '(all)') AS location_name,
    count(*) AS price_count, avg(usd_per_unit) AS mean_usd, min(usd_per_unit) AS low_usd,
    max(usd_per_unit) AS high_usd
FROM levels GROUP BY ALL
