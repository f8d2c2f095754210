-- Per source: all rows, those that pass its check, those that also have a key, and those kept.
SELECT 'orders' AS table_name, count(*) AS total, count(*) AS valid,
       count(order_id || customer_id) AS keyed, (SELECT count(*) FROM silver_orders) AS kept
FROM raw_orders
UNION ALL
SELECT 'order_items', count(*), count(*) FILTER (price >= 0),
       count(order_id || order_item_id) FILTER (price >= 0),
       (SELECT count(*) FROM silver_order_items)
FROM typed_order_items
UNION ALL
SELECT 'order_payments', count(*), count(*) FILTER (payment_value >= 0),
       count(order_id || payment_sequential) FILTER (payment_value >= 0),
       (SELECT count(*) FROM silver_order_payments)
FROM typed_order_payments
UNION ALL
SELECT 'order_reviews', count(*), count(*) FILTER (regexp_full_match(review_id, '[0-9a-f]{32}')),
       count(*) FILTER (regexp_full_match(review_id, '[0-9a-f]{32}')),
       (SELECT count(*) FROM silver_order_reviews)
FROM raw_order_reviews
UNION ALL
SELECT 'customers', count(*), count(*), count(customer_id || customer_unique_id),
       (SELECT count(*) FROM silver_customers)
FROM raw_customers
UNION ALL
SELECT 'sellers', count(*), count(*), count(seller_id), (SELECT count(*) FROM silver_sellers)
FROM raw_sellers
UNION ALL
SELECT 'products', count(*), count(*), count(product_id), (SELECT count(*) FROM silver_products)
FROM raw_products
UNION ALL
SELECT 'geolocation', count(*), count(*),
       (SELECT count(*) FROM raw_geolocation WHERE COLUMNS(*) IS NOT NULL),
       (SELECT count(*) FROM silver_geolocation)
FROM raw_geolocation
UNION ALL
SELECT 'category_name_translate', count(*), count(*),
       count(product_category_name || product_category_name_english),
       (SELECT count(*) FROM silver_category_translation)
FROM raw_category_name_translate
