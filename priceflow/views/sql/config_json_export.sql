SELECT * FROM product_configs
