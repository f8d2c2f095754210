WITH filled AS (
    SELECT 'dim_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_products
    UNION ALL BY NAME
    SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_customers
    UNION ALL BY NAME
    SELECT 'dim_sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_sellers
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_sales
    UNION ALL BY NAME
    SELECT 'fact_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_reviews
    UNION ALL BY NAME
    SELECT 'fact_payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_payments
)
SELECT table_name, column_name, row_count, row_count - present AS null_count
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE present
)
