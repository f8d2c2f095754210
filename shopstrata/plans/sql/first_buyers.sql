-- The row of the smallest buyer for each customer id.
SELECT DISTINCT ON (customer_id) * FROM dim_customers ORDER BY customer_id, customer_unique_id
