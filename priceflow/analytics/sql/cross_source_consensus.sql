-- uses: source_quotes
SELECT product_id, root_unit_id, price_date, count(*) AS source_count, min(quote) AS low_usd,
    median(quote) AS median_usd, max(quote) AS high_usd, max(quote) / min(quote) AS spread_ratio
FROM source_quotes GROUP BY ALL HAVING source_count >= 2
