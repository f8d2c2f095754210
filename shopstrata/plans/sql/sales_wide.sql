SELECT order_id, order_item_id, customer_id, product_id, seller_id, order_status,
       order_date, year, month, price, freight_value, category, customer_unique_id,
       c.zip_code AS customer_zip, c.city AS customer_city, c.state AS customer_state,
       s.zip_code AS seller_zip, s.city AS seller_city, s.state AS seller_state
FROM fact_sales
LEFT JOIN dim_products USING (product_id)
LEFT JOIN first_buyers c USING (customer_id)
LEFT JOIN dim_sellers s USING (seller_id)
