-- uses: comparable_prices
SELECT product_id, root_unit_id, price_date, source_id, avg(usd_per_unit) AS quote
FROM comparable_prices GROUP BY ALL
