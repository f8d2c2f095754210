SELECT order_id, due::DOUBLE AS charged, received::DOUBLE AS paid,
       (received - due)::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN received IS NULL THEN 'no_payment'
            WHEN received = due THEN 'matched' WHEN received > due THEN 'overpaid'
            ELSE 'underpaid' END AS outcome
FROM (
    SELECT order_id, sum(cents(price)) + sum(cents(freight_value)) AS due
    FROM silver_order_items GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(cents(payment_value)) AS received FROM silver_order_payments GROUP BY ALL
) USING (order_id)
