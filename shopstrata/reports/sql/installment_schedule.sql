WITH payments AS (
    SELECT purchased_at, (cents(payment_value)::DECIMAL(38, 2) * 100)::HUGEINT AS amount,
           if(payment_installments BETWEEN 1 AND 24, payment_installments, 1) AS n
    FROM fact_payments
    JOIN order_summary USING (order_id)
    WHERE purchased_at IS NOT NULL
)
SELECT (date_trunc('month', purchased_at) + to_months(i::INTEGER))::DATE AS due_month,
       count(*) AS installment_count,
       sum(amount // n + if(i = 0, amount % n, 0)) / 100 AS amount_due
FROM (SELECT *, unnest(range(n)) AS i FROM payments)
GROUP BY ALL
