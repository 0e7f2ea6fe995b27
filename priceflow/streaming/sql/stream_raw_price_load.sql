-- uses: price_feed_load
SELECT source_id, product_config_id, price_date, seq, price_value, product_category
FROM checked_feed WHERE seq IN (SELECT seq FROM price_feed_load WHERE outcome = 'inserted')
