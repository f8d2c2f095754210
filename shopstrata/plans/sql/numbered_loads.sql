SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS load_number
FROM (SELECT DISTINCT loaded_at FROM product_loads)
