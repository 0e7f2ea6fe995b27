SELECT source_id, $key(product_name) AS product_key, max(product_config_id) AS product_config_id,
    count(*) AS config_count
FROM product_configs JOIN products USING (product_id) JOIN sources USING (source_id) GROUP BY ALL
