SELECT min(standard_id) AS standard_id, source_id, product_id, location_id, source_date,
    arg_min(price_usd, standard_id) AS price_usd, count(*) - 1 AS copies_removed,
    count(DISTINCT price_usd) > 1 AS conflicting
FROM standard_prices GROUP BY ALL
