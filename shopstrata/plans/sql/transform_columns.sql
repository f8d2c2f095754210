SELECT * FROM typed_order_items
