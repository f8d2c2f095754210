SELECT DISTINCT ON (product_id) *
FROM translated_products
WHERE product_id IS NOT NULL
ORDER BY ALL NULLS LAST
