SELECT DISTINCT ON (order_id, payment_sequential) *
FROM typed_order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_value >= 0
ORDER BY ALL NULLS LAST
