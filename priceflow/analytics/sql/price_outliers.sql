WITH medians AS (
    SELECT raw_data_id, price_value, median(price_value::DECIMAL(24, 5)) OVER (
        PARTITION BY source_id, product_config_id ORDER BY price_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    ) AS middle
    FROM raw_prices WHERE price_value > 0
)
SELECT raw_data_id, price_value, middle::DOUBLE AS local_median, if(price_value > middle, 'spike', 'dip') AS reason
FROM medians WHERE price_value > 3 * middle OR 3 * price_value::DECIMAL(24, 5) < middle
UNION ALL
SELECT raw_data_id, price_value, NULL, 'not_positive' FROM raw_prices WHERE price_value <= 0
