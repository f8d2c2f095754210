SELECT DISTINCT ON (order_id, order_item_id) * FROM raw_order_items ORDER BY ALL NULLS LAST
