SELECT * FROM silver_order_payments
