SELECT order_id, order_purchase_timestamp, as_time(order_purchase_timestamp) AS parsed
FROM raw_orders
