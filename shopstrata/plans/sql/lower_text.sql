SELECT customer_id, customer_city, lower(customer_city) AS city FROM raw_customers
