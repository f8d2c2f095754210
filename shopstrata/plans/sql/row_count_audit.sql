SELECT * FROM silver_layer WHERE table_name = 'order_items'
