SELECT page_id, coalesce(product_header, 'Commodity') AS product_header,
    coalesce(category_header, 'Sectors') AS category_header
FROM landed_pages LEFT JOIN site_settings USING (source_id)
