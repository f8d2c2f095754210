SELECT order_id, count(customer_id) AS order_rows, count(order_item_id) AS item_count,
       sum(cents(price))::DOUBLE AS revenue,
       CASE WHEN order_rows = 0 THEN 'no_order' WHEN item_count = 0 THEN 'no_lines'
            WHEN order_rows > 1 THEN 'several_customers' END AS problem
FROM (SELECT * FROM silver_orders UNION ALL BY NAME SELECT * FROM silver_order_items)
GROUP BY order_id
HAVING problem IS NOT NULL
