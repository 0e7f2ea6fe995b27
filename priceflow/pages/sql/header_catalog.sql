-- uses: page_columns
SELECT page_kind, header,
    CASE WHEN header ILIKE '%commodity%' THEN 'product' WHEN header ILIKE '%sectors%' THEN 'product_category'
        WHEN header ILIKE '%price%' THEN 'price_value' WHEN header ILIKE '%date%' THEN 'price_date'
        ELSE header END AS renamed,
    month_day, count(*) AS page_count
FROM page_columns JOIN landed_pages USING (page_id) GROUP BY ALL
