WITH findings AS (
    SELECT 'fact_sales' AS table_name, count(*) AS checked_rows, unnest([
        ('order_date', 'not_null', count(*) - count(order_date)),
        ('order_item_id', 'unique', count(*) - count(DISTINCT (order_id, order_item_id))),
        ('price', 'range', count(*) FILTER (price < 0 OR NOT isfinite(price))),
        ('freight_value', 'range', count(*) FILTER (freight_value < 0 OR NOT isfinite(freight_value))),
        ('product_id', 'foreign_key',
         count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM dim_products))),
        ('seller_id', 'foreign_key',
         count(seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM dim_sellers))),
        ('customer_id', 'foreign_key',
         count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM dim_customers)))
    ]) AS finding
    FROM fact_sales
    UNION ALL
    SELECT 'fact_reviews', count(*), unnest([
        ('review_score', 'not_null', count(*) - count(review_score)),
        ('review_score', 'range', count(*) FILTER (review_score NOT BETWEEN 1 AND 5)),
        ('order_id', 'foreign_key',
         count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM fact_sales)))
    ])
    FROM fact_reviews
    UNION ALL
    SELECT 'fact_payments', count(*), unnest([
        ('payment_installments', 'range', count(*) FILTER (payment_installments < 1)),
        ('order_id', 'foreign_key',
         count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM fact_sales)))
    ])
    FROM fact_payments
    UNION ALL
    SELECT 'dim_products', count(*), ('category', 'not_null', count(*) - count(category))
    FROM dim_products
    UNION ALL
    SELECT 'dim_customers', count(*), unnest([
        ('city', 'not_null', count(*) - count(city)),
        ('customer_id', 'unique', count(*) - count(DISTINCT customer_id)),
        ('zip_code', 'pattern', count(*) FILTER (NOT regexp_full_match(zip_code, '[0-9]{5}')))
    ])
    FROM dim_customers
    UNION ALL
    SELECT 'dim_sellers', count(*), unnest([
        ('city', 'not_null', count(*) - count(city)),
        ('zip_code', 'pattern', count(*) FILTER (NOT regexp_full_match(zip_code, '[0-9]{5}')))
    ])
    FROM dim_sellers
)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule, checked_rows,
       finding[3] AS violations
FROM findings
