SELECT * FROM typed_order_payments WHERE payment_value >= 0
