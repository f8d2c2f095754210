WITH days AS (
    SELECT order_date, count(DISTINCT order_id) AS order_count, sum(cents(price)) AS amount
    FROM dim_dates
    LEFT JOIN fact_sales USING (order_date)
    GROUP BY ALL
)
SELECT order_date, order_count, amount::DOUBLE AS revenue,
       (sum(amount) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
       (sum(amount) OVER (PARTITION BY year(order_date) ORDER BY order_date))::DOUBLE AS revenue_ytd,
       (SELECT count(DISTINCT seller_id) FROM fact_sales s
        WHERE s.order_date BETWEEN days.order_date - 27 AND days.order_date) AS active_sellers_28d
FROM days
