SELECT seller_id, row_number() OVER in_turn AS entry_number,
       order_id, order_item_id, customer_id, order_purchase_timestamp,
       cents(price)::DOUBLE AS amount, (sum(cents(price)) OVER in_turn)::DOUBLE AS running_revenue
FROM fact_sales
WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
WINDOW in_turn AS (
    PARTITION BY seller_id ORDER BY order_purchase_timestamp, order_id, order_item_id, customer_id)
