-- uses: exchange_rate_load
SELECT from_code, to_code, date_trunc('month', rate_date)::DATE AS rate_month, count(*) AS day_count,
    arg_min(average_rate, rate_date) AS first_rate, arg_max(average_rate, rate_date) AS last_rate,
    avg(average_rate) AS mean_rate, min(average_rate) AS low_rate, max(average_rate) AS high_rate
FROM exchange_rate_load WHERE average_rate > 0 AND isfinite(average_rate) GROUP BY ALL
