SELECT DISTINCT ON (seller_id) * REPLACE (normalized(seller_city) AS seller_city)
FROM raw_sellers
WHERE seller_id IS NOT NULL
ORDER BY ALL NULLS LAST
