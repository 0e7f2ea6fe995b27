-- uses: coded_rates
WITH per_dollar AS (
    SELECT rate_date, to_code AS code, average_rate AS rate FROM coded_rates
    WHERE from_code = 'USD' AND to_code <> 'USD' AND average_rate > 0 AND isfinite(average_rate)
    UNION SELECT rate_date, 'USD', 1 FROM coded_rates
)
SELECT f.rate_date, f.code AS from_code, t.code AS to_code, t.rate / f.rate AS cross_rate,
    s.average_rate AS stored_rate
FROM per_dollar f JOIN per_dollar t ON t.rate_date = f.rate_date AND t.code <> f.code
LEFT JOIN coded_rates s ON s.rate_date = f.rate_date AND s.from_code = f.code AND s.to_code = t.code
