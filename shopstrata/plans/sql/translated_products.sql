SELECT product_id, product_category_name_english AS category,
       as_int(product_name_lenght) AS product_name_lenght,
       as_int(product_description_lenght) AS product_description_lenght,
       as_int(product_photos_qty) AS product_photos_qty,
       as_int(product_weight_g) AS product_weight_g,
       as_int(product_length_cm) AS product_length_cm,
       as_int(product_height_cm) AS product_height_cm,
       as_int(product_width_cm) AS product_width_cm
FROM raw_products
LEFT JOIN raw_category_name_translate USING (product_category_name)
