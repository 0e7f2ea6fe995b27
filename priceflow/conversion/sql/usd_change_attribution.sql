-- uses: usd_prices
WITH closes AS (
    SELECT source_id, product_config_id, date_trunc('month', price_date)::DATE AS price_month,
        price_value::DOUBLE AS price, rate, usd_price
    FROM usd_prices JOIN raw_prices USING (raw_data_id) WHERE usd_price > 0
    QUALIFY price_date = max(price_date) OVER (PARTITION BY source_id, product_config_id, price_month)
)
SELECT source_id, product_config_id, this.price_month, this.price / earlier.price AS local_factor,
    earlier.rate / this.rate AS currency_factor, this.usd_price / earlier.usd_price AS usd_factor
FROM closes this JOIN closes earlier USING (source_id, product_config_id)
WHERE earlier.price_month + INTERVAL 1 MONTH = this.price_month
