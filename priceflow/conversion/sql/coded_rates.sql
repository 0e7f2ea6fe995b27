SELECT f.currency_code AS from_code, t.currency_code AS to_code, rate_date, average_rate, min_rate, max_rate
FROM exchange_rates JOIN currencies f ON f.currency_id = from_currency_id
JOIN currencies t ON t.currency_id = to_currency_id
