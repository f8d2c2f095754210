-- Each check is a column's name, its text and whether that text parsed.
WITH checked AS (
    SELECT 'orders' AS table_name, order_id AS record_id, [
        ('order_purchase_timestamp', order_purchase_timestamp,
         as_time(order_purchase_timestamp) IS NOT NULL),
        ('order_approved_at', order_approved_at, as_time(order_approved_at) IS NOT NULL),
        ('order_delivered_carrier_date', order_delivered_carrier_date,
         as_time(order_delivered_carrier_date) IS NOT NULL),
        ('order_delivered_customer_date', order_delivered_customer_date,
         as_time(order_delivered_customer_date) IS NOT NULL),
        ('order_estimated_delivery_date', order_estimated_delivery_date,
         as_time(order_estimated_delivery_date) IS NOT NULL)
    ] AS checks
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', order_id, [
        ('shipping_limit_date', shipping_limit_date, as_time(shipping_limit_date) IS NOT NULL),
        ('price', price, as_double(price) IS NOT NULL),
        ('freight_value', freight_value, as_double(freight_value) IS NOT NULL)
    ]
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', order_id, [
        ('payment_sequential', payment_sequential, as_int(payment_sequential) IS NOT NULL),
        ('payment_installments', payment_installments, as_int(payment_installments) IS NOT NULL),
        ('payment_value', payment_value, as_double(payment_value) IS NOT NULL)
    ]
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', review_id, [
        ('review_score', review_score, as_int(review_score) IS NOT NULL),
        ('review_creation_date', review_creation_date, as_time(review_creation_date) IS NOT NULL),
        ('review_answer_timestamp', review_answer_timestamp,
         as_time(review_answer_timestamp) IS NOT NULL)
    ]
    FROM raw_order_reviews
    UNION ALL
    SELECT 'products', product_id, [
        ('product_name_lenght', product_name_lenght, as_int(product_name_lenght) IS NOT NULL),
        ('product_description_lenght', product_description_lenght,
         as_int(product_description_lenght) IS NOT NULL),
        ('product_photos_qty', product_photos_qty, as_int(product_photos_qty) IS NOT NULL),
        ('product_weight_g', product_weight_g, as_int(product_weight_g) IS NOT NULL),
        ('product_length_cm', product_length_cm, as_int(product_length_cm) IS NOT NULL),
        ('product_height_cm', product_height_cm, as_int(product_height_cm) IS NOT NULL),
        ('product_width_cm', product_width_cm, as_int(product_width_cm) IS NOT NULL)
    ]
    FROM raw_products
)
SELECT table_name, record_id,
       array_to_string([c[1] FOR c IN checks IF c[2] IS NOT NULL AND NOT c[3]], ',') AS failed_columns
FROM checked
WHERE failed_columns <> ''
