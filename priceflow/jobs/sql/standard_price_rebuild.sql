-- uses: standard_terms
WITH due AS (
    SELECT raw_data_id, source_id, product_id, location_id, price_date AS source_date, quantity, unit_id,
        price_value AS price_usd
    FROM raw_prices SEMI JOIN sources USING (source_id) JOIN standard_terms USING (product_config_id)
    QUALIFY row_number() OVER (PARTITION BY source_id, product_id, location_id, price_date ORDER BY raw_data_id) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, product_id, location_id, source_date ORDER BY standard_id) AS n
    FROM standard_prices
)
SELECT CASE WHEN standard_id IS NULL THEN 'inserted' WHEN d.raw_data_id IS NULL THEN 'deleted' ELSE 'updated' END
        AS action,
    coalesce(standard_id, d.raw_data_id) AS row_id, coalesce(d.source_id, s.source_id) AS source_id,
    coalesce(d.product_id, s.product_id) AS product_id, coalesce(d.location_id, s.location_id) AS location_id,
    coalesce(d.source_date, s.source_date) AS source_date, d.raw_data_id, d.quantity, d.unit_id, d.price_usd,
    s.price_usd AS old_price
FROM due d FULL JOIN numbered s ON n = 1 AND s.source_id = d.source_id AND s.product_id = d.product_id
    AND s.location_id IS NOT DISTINCT FROM d.location_id AND s.source_date = d.source_date
WHERE (d.raw_data_id, d.quantity, d.unit_id, d.price_usd)
    IS DISTINCT FROM (s.raw_data_id, s.quantity, s.unit_id, s.price_usd)
