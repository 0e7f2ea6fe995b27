WITH numbers AS (
    SELECT DISTINCT *, $number(price_value) AS written,
        try_cast(written AS DECIMAL(34, 12)) * 100 AS cents
    FROM price_feed
)
SELECT seq, $key(product) AS product, $trim(product_category) AS product_category, price_date,
    CASE WHEN cents - floor(cents) = 0.5 THEN (floor(cents) + abs(floor(cents) % 2)) / 100
        WHEN isfinite(written::DOUBLE) THEN coalesce(round(cents) / 100, written::DOUBLE) END AS price_number,
    if(price_number IS NULL, price_value, NULL) AS price_text
FROM numbers
