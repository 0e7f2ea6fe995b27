-- uses: checked_feed
SELECT seq, source_id, product_config_id, price_date, price_value, coalesce(rejection, CASE
    WHEN seq > min(seq) OVER (PARTITION BY source_id, product_config_id, price_date, rejection) OR EXISTS (
        FROM raw_prices r
        WHERE r.source_id = f.source_id AND r.product_config_id = f.product_config_id AND r.price_date = f.price_date
    ) THEN 'duplicate' ELSE 'inserted' END) AS outcome
FROM checked_feed f
