SELECT raw_data_id, source_name, price_date, product_name, location_name, price_value, product_category,
    r.last_update, concat_ws(' - ', product_name, price_date, price_value) AS label
FROM raw_prices r LEFT JOIN sources USING (source_id) LEFT JOIN product_configs USING (product_config_id)
LEFT JOIN products USING (product_id) LEFT JOIN locations USING (location_id)
