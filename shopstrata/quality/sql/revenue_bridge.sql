WITH keyed AS (
    SELECT price FROM typed_order_items WHERE price >= 0 AND order_id || order_item_id IS NOT NULL
), moves(step, sign, price) AS (
    SELECT 'bronze', 1, price FROM typed_order_items
    UNION ALL SELECT 'invalid_price', -1, price FROM typed_order_items WHERE price < 0 OR price IS NULL
    UNION ALL SELECT 'null_key', -1, price FROM typed_order_items
              WHERE price >= 0 AND order_id || order_item_id IS NULL
    UNION ALL SELECT 'duplicate', -1, price
              FROM (SELECT price FROM keyed EXCEPT ALL SELECT price FROM silver_order_items)
    UNION ALL SELECT 'silver', 1, price FROM silver_order_items
    UNION ALL SELECT 'no_order', -1, price
              FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'several_customers', 1, price FROM fact_sales
              QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id) > 1
    UNION ALL SELECT 'gold', 1, price FROM fact_sales
), steps(position, step) AS (
    VALUES (1, 'bronze'), (2, 'invalid_price'), (3, 'null_key'), (4, 'duplicate'), (5, 'silver'),
           (6, 'no_order'), (7, 'several_customers'), (8, 'gold')
)
SELECT position, step, coalesce(sum(sign), 0)::BIGINT AS item_count,
       coalesce(sum(sign * cents(price)), 0)::DOUBLE AS revenue
FROM steps
LEFT JOIN moves USING (step)
GROUP BY ALL
