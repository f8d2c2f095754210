SELECT customer_id, customer_city, normalized(customer_city) AS city FROM raw_customers
