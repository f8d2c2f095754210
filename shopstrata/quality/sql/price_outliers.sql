SELECT order_id, order_item_id, product_id, price,
       median(price) OVER (PARTITION BY product_id) AS median_price,
       count(*) OVER (PARTITION BY product_id) AS product_lines
FROM silver_order_items
WHERE product_id IS NOT NULL AND isfinite(price)
QUALIFY product_lines >= 5 AND (price > 5 * median_price OR 5 * price < median_price)
