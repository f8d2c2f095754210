SELECT DISTINCT ON (customer_id, customer_unique_id) *
FROM raw_customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
ORDER BY ALL NULLS LAST
