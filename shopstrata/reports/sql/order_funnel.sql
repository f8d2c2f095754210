WITH times AS (
    SELECT DISTINCT ON (order_id) order_purchase_timestamp AS t1, order_approved_at AS t2,
           order_delivered_carrier_date AS t3, order_delivered_customer_date AS t4
    FROM silver_orders
    WHERE order_purchase_timestamp IS NOT NULL
    ORDER BY order_id, customer_id
)
SELECT date_trunc('month', t1)::DATE AS purchase_month,
       count(*) AS purchased, count(t2) AS approved, count(t3) AS shipped, count(t4) AS delivered,
       avg(epoch(t2 - t1) / 3600) FILTER (t2 >= t1) AS approval_hours,
       avg(epoch(t3 - t2) / 3600) FILTER (t3 >= t2) AS handover_hours,
       avg(epoch(t4 - t3) / 3600) FILTER (t4 >= t3) AS transit_hours
FROM times
GROUP BY ALL
