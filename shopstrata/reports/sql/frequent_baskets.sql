-- Each frequent set is extended by the later categories of the orders that contain it.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, category FROM sales_wide WHERE category IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS all_orders FROM baskets
), frequent(members, orders) AS (
    SELECT []::VARCHAR[], list(DISTINCT order_id) FROM baskets
    UNION ALL
    SELECT list_append(members, category), list(order_id)
    FROM (SELECT members, unnest(orders) AS order_id FROM frequent)
    JOIN baskets USING (order_id), total
    WHERE len(members) = 0 OR category > members[-1]
    GROUP BY members, category, all_orders
    HAVING count(*) >= 5 AND count(*) * 1000 >= all_orders
)
SELECT array_to_string(members, ',') AS categories, len(members)::INTEGER AS set_size,
       len(orders) AS order_count, len(orders) / all_orders AS support
FROM frequent, total
WHERE len(members) > 0
