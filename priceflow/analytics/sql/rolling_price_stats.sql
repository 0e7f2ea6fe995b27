SELECT raw_data_id, count(*) OVER recent AS price_count, avg(price_value) OVER recent AS mean_price,
    min(price_value) OVER recent AS low_price, max(price_value) OVER recent AS high_price,
    if(price_count > 1 AND low_price = high_price, 0, stddev_samp(price_value) OVER recent) AS stddev_price
FROM raw_prices WHERE price_value > 0
WINDOW recent AS (PARTITION BY source_id, product_config_id ORDER BY price_date RANGE INTERVAL 29 DAYS PRECEDING)
