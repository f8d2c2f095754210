SELECT p.product_category_name, count(DISTINCT product_id) AS product_count,
       min(product_category_name_english) AS suggested_category
FROM raw_products p
LEFT JOIN silver_category_translation t
       ON normalized(t.product_category_name) = normalized(p.product_category_name)
WHERE product_id IN (SELECT product_id FROM dim_products WHERE category IS NULL)
  AND p.product_category_name IS NOT NULL
  AND p.product_category_name NOT IN (SELECT product_category_name FROM silver_category_translation)
GROUP BY ALL
