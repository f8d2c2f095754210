SELECT order_id, order_item_id, product_id, seller_id,
       as_time(shipping_limit_date) AS shipping_limit_date,
       as_double(price) AS price,
       as_double(freight_value) AS freight_value
FROM raw_order_items
