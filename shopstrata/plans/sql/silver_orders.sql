SELECT DISTINCT ON (order_id, customer_id) *
FROM typed_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
ORDER BY ALL NULLS LAST
