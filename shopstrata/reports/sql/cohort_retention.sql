WITH purchases AS (
    SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_unique_id))::DATE
                  AS cohort_month
    FROM order_summary
    WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, datediff('month', cohort_month, purchased_at)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_unique_id) AS active_buyers,
       active_buyers / cohort_size AS retention, sum(revenue::DECIMAL(38, 2))::DOUBLE AS revenue
FROM purchases
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
