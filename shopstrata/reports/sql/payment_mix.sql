WITH types AS (
    SELECT year(purchased_at)::INTEGER AS year, month(purchased_at)::INTEGER AS month, payment_type,
           count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           sum(cents(payment_value))::DOUBLE AS paid,
           avg(payment_installments) FILTER (payment_installments BETWEEN 1 AND 24)
               AS mean_installments
    FROM fact_payments
    LEFT JOIN order_summary USING (order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_installments),
       paid / nullif(sum(paid) OVER (PARTITION BY year, month), 0) AS paid_share, mean_installments
FROM types
