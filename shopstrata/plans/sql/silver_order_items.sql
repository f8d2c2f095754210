SELECT DISTINCT ON (order_id, order_item_id) *
FROM typed_order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND price >= 0
ORDER BY ALL NULLS LAST
