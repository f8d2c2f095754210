SELECT order_id, order_purchase_timestamp, year(order_purchase_timestamp)::INTEGER AS year
FROM typed_orders
