SELECT seller_id, zip_code, seller_city, seller_state, city, state, lat, lng
FROM silver_sellers
JOIN dim_sellers USING (seller_id)
