-- uses: page_price_rows, unit_reply_flatten, unit_conversion_closure
WITH prices AS (
    SELECT page_id, table_ix, row_ix, price_date, $key(product) AS product_key,
        try_cast($number(digits) AS DECIMAL(18, 4)) AS amount
    FROM (SELECT *, regexp_replace(price_value, '[, ]', '', 'g') AS digits FROM page_price_rows)
    WHERE product_key <> '' AND amount IS NOT NULL
), entries AS (
    SELECT page_id, entry, commodity, $key(commodity) AS commodity_key,
        (SELECT min(unit_id) FROM units WHERE $key(unit_code) = $key(weight)) AS unit_id,
        (SELECT min(currency_id) FROM currencies WHERE $key(currency_code) = $key(price)) AS currency_id
    FROM unit_reply_flatten WHERE entry <> 'rejected'
), stated AS (
    SELECT p.*, coalesce(entry, 'none') AS basis, unit_id, currency_id
    FROM prices p LEFT JOIN entries e ON e.page_id = p.page_id AND (entry = 'default' OR commodity_key = product_key)
    QUALIFY row_number() OVER (PARTITION BY p.page_id, table_ix, row_ix ORDER BY entry, commodity) = 1
), quotes AS (
    SELECT to_currency_id, rate_date, average_rate
    FROM exchange_rates JOIN currencies ON currency_id = from_currency_id
    WHERE currency_code = 'USD' AND average_rate > 0 AND isfinite(average_rate)
)
SELECT page_id, table_ix, row_ix, amount AS price_value, basis, unit_id, currency_id, root_unit_id,
    if(currency_code = 'USD', 1, average_rate) AS rate, amount::DOUBLE / rate * per_root AS usd_per_unit
FROM stated LEFT JOIN unit_conversion_closure USING (unit_id) LEFT JOIN currencies USING (currency_id)
ASOF LEFT JOIN quotes ON currency_id = to_currency_id AND price_date >= rate_date
