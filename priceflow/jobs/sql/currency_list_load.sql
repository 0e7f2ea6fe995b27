-- uses: currency_options
WITH incoming AS (
    SELECT currency_code, last(currency_name ORDER BY fetched_at, page_id) AS listed
    FROM currency_options JOIN landed_pages USING (page_id) GROUP BY ALL
)
SELECT currency_code, coalesce(listed, c.currency_name) AS currency_name,
    if(currency_id IS NULL, false, need_to_scrape) AS need_to_scrape,
    CASE WHEN currency_id IS NULL THEN 'inserted' WHEN listed IS NULL THEN 'kept'
        WHEN listed = c.currency_name THEN 'unchanged' ELSE 'updated' END AS action
FROM currencies c FULL JOIN incoming USING (currency_code)
