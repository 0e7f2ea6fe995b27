WITH requests AS (
    SELECT 'USD' AS from_code, starts::DATE AS window_start,
        unnest(string_split('AUD BRL CAD CHF CNY EUR GBP HKD INR JPY KRW MXN NOK NZD SEK SGD TRY ZAR', ' ')) AS to_code
    FROM generate_series(DATE '2019-01-01', DATE '2025-12-01', INTERVAL 4 MONTH) windows(starts)
)
SELECT r.from_code, r.to_code, window_start, strftime(window_start, '%m') AS from_month,
    strftime(window_start + INTERVAL 3 MONTH, '%m') AS to_month, count(p.page_id) AS fetches,
    first(p.page_id ORDER BY fetched_at DESC, p.page_id DESC) FILTER (html IS NOT NULL) AS page_id,
    CASE WHEN count(html) > 0 THEN 'landed' WHEN fetches > 0 THEN 'failed' ELSE 'missing' END AS status
FROM requests r LEFT JOIN landed_pages p
    ON page_kind = 'rate' AND p.from_code = r.from_code AND p.to_code = r.to_code AND page_date = window_start
GROUP BY r.from_code, r.to_code, window_start
