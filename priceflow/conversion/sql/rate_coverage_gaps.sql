-- uses: usd_prices
SELECT currency_code, date_trunc('month', price_date)::DATE AS price_month, count(*) AS price_count,
    count(*) FILTER (rate_date = price_date) AS same_day, count(*) FILTER (rate_date < price_date) AS carried,
    count(*) FILTER (rate IS NULL) AS no_rate, max(price_date - rate_date)::INT AS max_rate_age
FROM usd_prices JOIN raw_prices USING (raw_data_id) WHERE currency_code <> 'USD' GROUP BY ALL
