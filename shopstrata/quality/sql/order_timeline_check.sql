WITH stages AS (
    SELECT order_id, customer_id, unnest([1, 2, 3, 4]) AS step,
           unnest(['purchased', 'approved', 'shipped', 'delivered']) AS stage,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date]) AS reached_at
    FROM silver_orders
)
SELECT order_id, customer_id, stage, lag(stage) OVER in_turn AS previous_stage,
       epoch(lag(reached_at) OVER in_turn - reached_at) / 3600 AS hours_early
FROM stages
WHERE reached_at IS NOT NULL
WINDOW in_turn AS (PARTITION BY order_id, customer_id ORDER BY step)
QUALIFY hours_early > 0
