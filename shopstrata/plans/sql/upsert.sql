SELECT DISTINCT ON (product_id) *
FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM product_loads)
WHERE product_id IS NOT NULL
ORDER BY product_id, loaded_at DESC NULLS LAST, product_category_name, product_name_lenght,
         product_description_lenght, product_photos_qty, product_weight_g, product_length_cm,
         product_height_cm, product_width_cm
