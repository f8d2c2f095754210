SELECT seller_id, seller_zip_code_prefix AS zip_code, city, state, lat, lng
FROM silver_sellers
LEFT JOIN group_representative place ON place.zip_code = seller_zip_code_prefix
