SELECT order_id, order_purchase_timestamp, month(order_purchase_timestamp)::INTEGER AS month
FROM typed_orders
