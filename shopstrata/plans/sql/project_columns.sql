SELECT customer_id, customer_unique_id, customer_zip_code_prefix FROM raw_customers
