-- uses: daily_price_standardize, standard_terms
WITH outcomes AS (
    SELECT source_id, CASE
        WHEN source_id NOT IN (SELECT source_id FROM sources)
            OR product_config_id NOT IN (SELECT product_config_id FROM product_configs) THEN 'no_parent'
        WHEN product_config_id NOT IN (SELECT product_config_id FROM standard_terms) THEN 'unknown_unit'
        WHEN raw_data_id IN (SELECT raw_data_id FROM daily_price_standardize) THEN 'inserted'
        ELSE 'duplicate' END AS outcome
    FROM raw_prices
)
SELECT source_id, count(*) AS raw_rows, count(*) FILTER (outcome = 'no_parent') AS no_parent,
    count(*) FILTER (outcome = 'unknown_unit') AS unknown_unit, count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'inserted') AS inserted, inserted > 0 AS succeeded
FROM outcomes GROUP BY source_id
