SELECT order_id, order_item_id, price, as_double(price) AS parsed FROM raw_order_items
