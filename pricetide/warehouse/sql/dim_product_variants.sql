SELECT product_id AS product_key, product_name, brand, unit, product_link FROM variants
