WITH quotes AS (
    SELECT to_currency_id, rate_date AS quoted, average_rate
    FROM exchange_rates JOIN currencies ON currency_id = from_currency_id
    WHERE currency_code = 'USD' AND average_rate > 0 AND isfinite(average_rate)
), prices AS (
    SELECT raw_data_id, price_date, price_value, input_currency_id, currency_code
    FROM raw_prices JOIN product_configs USING (product_config_id)
    LEFT JOIN currencies ON currency_id = input_currency_id
)
SELECT raw_data_id, currency_code, if(currency_code = 'USD', price_date, quoted) AS rate_date,
    if(currency_code = 'USD', 1, average_rate) AS rate, price_value::DOUBLE / rate AS usd_price
FROM prices ASOF LEFT JOIN quotes ON input_currency_id = to_currency_id AND price_date >= quoted
