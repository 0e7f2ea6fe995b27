WITH closes AS (
    SELECT source_id, product_config_id, date_trunc('week', price_date)::DATE AS week_start,
        (price_value::DECIMAL(28, 4) * 10000)::HUGEINT AS ticks, $key(product_category) AS sector
    FROM raw_prices WHERE price_value > 0
    QUALIFY price_date = max(price_date) OVER (PARTITION BY source_id, product_config_id, week_start)
), moves AS (
    SELECT this.week_start, this.sector, source_id, product_config_id, sign(this.ticks - earlier.ticks) AS way,
        (20000 * abs(this.ticks - earlier.ticks) // earlier.ticks + 1) // 2 AS hundredths
    FROM closes this JOIN closes earlier USING (source_id, product_config_id)
    WHERE earlier.week_start + 7 = this.week_start
)
SELECT week_start, sector, if(way > 0, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY week_start, sector, way ORDER BY hundredths DESC, source_id, product_config_id
    )::INT AS place,
    source_id, product_config_id, ((way * hundredths)::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2) AS change_pct
FROM moves WHERE sector <> '' AND hundredths > 0 QUALIFY place <= 10
