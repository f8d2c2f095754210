SELECT order_id, as_int(payment_sequential) AS payment_sequential, payment_type,
       as_int(payment_installments) AS payment_installments,
       as_double(payment_value) AS payment_value
FROM raw_order_payments
