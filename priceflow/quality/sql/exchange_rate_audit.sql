-- uses: usd_prices
WITH usable AS (
    SELECT *, lag(average_rate) OVER pair AS earlier, lead(average_rate) OVER pair AS later
    FROM exchange_rates WHERE average_rate > 0 AND isfinite(average_rate)
    WINDOW pair AS (PARTITION BY from_currency_id, to_currency_id ORDER BY rate_date, rate_id)
), findings(rate_id, finding) AS (
    SELECT rate_id, 'unusable' FROM exchange_rates ANTI JOIN usable USING (rate_id)
    UNION ALL SELECT rate_id, 'swapped_bounds' FROM exchange_rates WHERE min_rate > max_rate
    UNION ALL SELECT rate_id, 'outside_bounds' FROM usable
    WHERE (average_rate - min_rate) * (average_rate - max_rate) > 0
    UNION ALL SELECT rate_id, 'spike' FROM usable
    WHERE average_rate > 3 * earlier AND average_rate > 3 * later
        OR 3 * average_rate < earlier AND 3 * average_rate < later
)
SELECT rate_id, finding, rate_date, from_currency_id, to_currency_id, average_rate, (
    SELECT count(*) FROM usd_prices p
    WHERE f.currency_code = 'USD' AND t.currency_code <> 'USD'
        AND p.currency_code = t.currency_code AND p.rate_date = r.rate_date
) AS price_count
FROM findings JOIN exchange_rates r USING (rate_id)
LEFT JOIN currencies f ON f.currency_id = from_currency_id LEFT JOIN currencies t ON t.currency_id = to_currency_id
