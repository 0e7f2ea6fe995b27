-- uses: unit_reply_flatten, product_config_map
SELECT product_config_id, page_id, weight AS stated_unit, price AS stated_currency, unit_code, currency_code,
    ($key(weight) = $key(unit_code)) IS TRUE AS unit_agrees,
    ($key(price) = $key(currency_code)) IS TRUE AS currency_agrees
FROM unit_reply_flatten JOIN landed_pages p USING (page_id)
JOIN product_config_map m ON m.source_id = p.source_id AND product_key = $key(commodity)
JOIN product_configs USING (product_config_id)
LEFT JOIN units ON unit_id = input_unit_id LEFT JOIN currencies ON currency_id = input_currency_id
WHERE entry = 'commodity'
QUALIFY row_number() OVER (PARTITION BY product_config_id ORDER BY fetched_at DESC, page_id DESC, commodity DESC) = 1
