SELECT order_id, order_purchase_timestamp,
       (dayofweek(order_purchase_timestamp) + 1)::INTEGER AS weekday
FROM typed_orders
