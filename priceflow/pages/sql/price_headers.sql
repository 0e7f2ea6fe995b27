SELECT page_id, 'Commodity' AS product_header, 'Sectors' AS category_header FROM landed_pages
