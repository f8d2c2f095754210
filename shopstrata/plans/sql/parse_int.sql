SELECT product_id, product_weight_g, as_int(product_weight_g) AS parsed FROM raw_products
