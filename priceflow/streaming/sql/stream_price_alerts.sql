-- uses: checked_feed
WITH quotes AS (
    SELECT source_id, product_config_id, price_date, arg_min(price_value, seq) AS price_value
    FROM checked_feed WHERE rejection IS NULL GROUP BY ALL
)
SELECT *, lag(price_date) OVER series AS previous_date, lag(price_value) OVER series AS previous_price,
    if(price_value > previous_price, 'up', 'down') AS direction
FROM quotes WHERE price_value > 0
WINDOW series AS (PARTITION BY source_id, product_config_id ORDER BY price_date)
QUALIFY 10 * abs(price_value::DECIMAL(24, 4) - previous_price) >= previous_price
