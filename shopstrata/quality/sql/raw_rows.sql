-- Every row of the nine sources, as the list of its values.
SELECT 'orders' AS table_name, [*COLUMNS(*)] AS cells FROM raw_orders
UNION ALL SELECT 'order_items', [*COLUMNS(*)] FROM raw_order_items
UNION ALL SELECT 'order_payments', [*COLUMNS(*)] FROM raw_order_payments
UNION ALL SELECT 'order_reviews', [*COLUMNS(*)] FROM raw_order_reviews
UNION ALL SELECT 'customers', [*COLUMNS(*)] FROM raw_customers
UNION ALL SELECT 'sellers', [*COLUMNS(*)] FROM raw_sellers
UNION ALL SELECT 'geolocation', [*COLUMNS(*)] FROM raw_geolocation
UNION ALL SELECT 'products', [*COLUMNS(*)] FROM raw_products
UNION ALL SELECT 'category_name_translate', [*COLUMNS(*)] FROM raw_category_name_translate
