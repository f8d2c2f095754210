WITH winners AS (
    SELECT order_id, customer_id, order_status,
           as_time(order_purchase_timestamp) AS order_purchase_timestamp,
           as_time(order_approved_at) AS order_approved_at,
           as_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
           as_time(order_delivered_customer_date) AS order_delivered_customer_date,
           as_time(order_estimated_delivery_date) AS order_estimated_delivery_date,
           update_id
    FROM order_updates
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM silver_orders ANTI JOIN winners USING (order_id, customer_id)
