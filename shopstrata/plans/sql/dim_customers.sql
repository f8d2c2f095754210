SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code, city, state, lat, lng
FROM silver_customers
LEFT JOIN group_representative place ON place.zip_code = customer_zip_code_prefix
