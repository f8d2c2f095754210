WITH first_rows AS (
    SELECT DISTINCT ON (order_id) * FROM silver_orders ORDER BY order_id, customer_id
), sold AS (
    SELECT order_id, count(*) AS lines, sum(cents(price)) AS prices,
           sum(cents(freight_value)) AS freights
    FROM silver_order_items GROUP BY ALL
), received AS (
    SELECT order_id, sum(cents(payment_value)) AS amount FROM fact_payments GROUP BY ALL
), rated AS (
    SELECT order_id, avg(review_score) AS score
    FROM fact_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT order_id, customer_id, customer_unique_id, zip_code, state, order_status,
       order_purchase_timestamp AS purchased_at,
       order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS estimated_at,
       coalesce(lines, 0) AS item_count,
       coalesce(prices, 0)::DOUBLE AS revenue,
       coalesce(freights, 0)::DOUBLE AS freight,
       coalesce(amount, 0)::DOUBLE AS paid,
       score AS review_score,
       if(delivered_at >= purchased_at, epoch(delivered_at - purchased_at) / 86400, NULL)
           AS delivery_days,
       if(delivered_at >= purchased_at, delivered_at::DATE - estimated_at::DATE, NULL)::INTEGER
           AS delay_days
FROM first_rows
LEFT JOIN first_buyers USING (customer_id)
LEFT JOIN sold USING (order_id)
LEFT JOIN received USING (order_id)
LEFT JOIN rated USING (order_id)
