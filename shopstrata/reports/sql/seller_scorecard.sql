WITH volumes AS (
    SELECT s.seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           sum(cents(s.price))::DOUBLE AS revenue,
           avg((order_delivered_carrier_date > shipping_limit_date)::INTEGER) AS late_handover_share
    FROM fact_sales s
    JOIN silver_order_items USING (order_id, order_item_id)
    GROUP BY ALL
), ratings AS (
    SELECT seller_id, avg(review_score) AS mean_review
    FROM (SELECT DISTINCT seller_id, order_id FROM fact_sales)
    JOIN order_summary USING (order_id)
    GROUP BY ALL
)
SELECT * FROM volumes JOIN ratings USING (seller_id)
