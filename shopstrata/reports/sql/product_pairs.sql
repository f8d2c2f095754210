WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS a_orders, b.orders AS b_orders
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a_orders * b_orders) AS lift
FROM pairs
WHERE pair_orders >= 2
