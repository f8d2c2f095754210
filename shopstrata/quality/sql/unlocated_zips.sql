SELECT missing.*, place.zip_code AS suggested_zip
FROM (
    SELECT zip_code, count(customer_id) AS customer_count, count(seller_id) AS seller_count
    FROM (SELECT * FROM dim_customers UNION ALL BY NAME SELECT * FROM dim_sellers)
    WHERE zip_code IS NOT NULL AND city IS NULL
    GROUP BY ALL
) missing
LEFT JOIN group_representative place
       ON place.zip_code = lpad(nullif(regexp_extract(missing.zip_code, '^ *(\d{1,5})', 1), ''), 5, '0')
