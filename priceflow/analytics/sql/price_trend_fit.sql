WITH points AS (
    SELECT *, ln(price_value::DOUBLE) AS y,
        price_date - max(price_date) OVER (PARTITION BY source_id, product_config_id) AS x
    FROM raw_prices WHERE price_value > 0
)
SELECT source_id, product_config_id, count(*) AS price_count, max(price_date) AS last_date,
    exp(regr_slope(y, x)) AS daily_factor, exp(regr_intercept(y, x)) AS trend_price
FROM points GROUP BY ALL HAVING price_count >= 10
