-- uses: usd_prices, exchange_rate_load
WITH loaded AS (
    SELECT to_code, rate_date AS quoted, average_rate FROM exchange_rate_load
    WHERE from_code = 'USD' AND average_rate > 0 AND isfinite(average_rate)
)
SELECT raw_data_id, currency_code, price_date, rate AS old_rate, average_rate AS new_rate,
    usd_price AS old_usd_price, price_value::DOUBLE / average_rate AS new_usd_price
FROM usd_prices JOIN raw_prices USING (raw_data_id)
ASOF LEFT JOIN loaded ON currency_code = to_code AND price_date >= quoted
WHERE currency_code <> 'USD' AND rate IS DISTINCT FROM average_rate
