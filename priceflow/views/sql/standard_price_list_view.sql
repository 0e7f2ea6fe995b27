SELECT standard_id, source_name, product_name, location_name, unit_code, price_usd, source_date, s.last_update,
    concat_ws(' - ', product_name, location_name, unit_code, price_usd) AS label
FROM standard_prices s LEFT JOIN sources USING (source_id) LEFT JOIN products USING (product_id)
LEFT JOIN locations USING (location_id) LEFT JOIN units USING (unit_id)
