SELECT product_id, category, product_category_name, translations
FROM raw_products
LEFT JOIN (
    SELECT product_category_name, min(product_category_name_english) AS category,
           count(*) AS translations
    FROM raw_category_name_translate GROUP BY ALL
) USING (product_category_name)
