SELECT customer_id, customer_city, trim(customer_city, ' ') AS city FROM raw_customers
