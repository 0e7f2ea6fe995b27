-- Each level carries the currencies that its day has reached so far.
WITH RECURSIVE usable AS (
    SELECT * FROM exchange_rates WHERE average_rate > 0 AND isfinite(average_rate)
), steps AS (
    SELECT rate_date, origin, target, arg_min(step_rate, inverted) AS step_rate
    FROM (
        SELECT rate_date, from_currency_id, to_currency_id, average_rate, 0 FROM usable
        UNION ALL SELECT rate_date, to_currency_id, from_currency_id, 1 / average_rate, 1 FROM usable
    ) both_ways(rate_date, origin, target, step_rate, inverted)
    GROUP BY ALL
), chains(rate_date, currency_path, rate, reached) AS (
    SELECT DISTINCT rate_date, [origin], 1::DOUBLE, [origin]
    FROM steps JOIN currencies ON currency_id = origin WHERE currency_code = 'USD'
    UNION ALL
    SELECT rate_date, longer, product, reached || list(target) OVER (PARTITION BY rate_date)
    FROM (
        SELECT rate_date, target, min(currency_path || [target]) AS longer,
            first(rate * step_rate ORDER BY currency_path) AS product, any_value(reached) AS reached
        FROM chains JOIN steps USING (rate_date)
        WHERE origin = currency_path[-1] AND NOT list_contains(reached, target) GROUP BY rate_date, target
    )
)
SELECT rate_date, currency_path[-1] AS currency_id, (len(currency_path) - 1)::INT AS hops, currency_path, rate
FROM chains WHERE len(currency_path) > 1
