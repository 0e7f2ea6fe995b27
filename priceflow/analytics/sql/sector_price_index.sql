WITH means AS (
    SELECT $key(product_category) AS sector, source_id, product_config_id,
        date_trunc('month', price_date)::DATE AS price_month, avg(price_value) AS price
    FROM raw_prices WHERE price_value > 0 AND sector <> '' GROUP BY ALL
), links AS (
    SELECT m.sector, m.price_month, count(e.price) AS matched_series, coalesce(geomean(m.price / e.price), 1) AS link
    FROM means m LEFT JOIN means e ON e.sector = m.sector AND e.source_id = m.source_id
        AND e.product_config_id = m.product_config_id AND e.price_month + INTERVAL 1 MONTH = m.price_month
    GROUP BY m.sector, m.price_month
)
SELECT *, 100 * product(link) OVER (PARTITION BY sector ORDER BY price_month) AS index_value FROM links
