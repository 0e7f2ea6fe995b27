SELECT raw_data_id, r.source_id, price_date, min(standard_id) AS standard_id, count(standard_id) AS links,
    CASE links WHEN 0 THEN 'pending' WHEN 1 THEN 'standardized' ELSE 'repeated' END AS status
FROM raw_prices r LEFT JOIN standard_prices USING (raw_data_id) GROUP BY raw_data_id, r.source_id, price_date
