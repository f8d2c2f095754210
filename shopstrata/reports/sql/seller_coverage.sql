WITH areas AS (
    SELECT zip_code, lat, lng, count(DISTINCT customer_unique_id) AS buyer_count
    FROM silver_customers JOIN zip_centres ON zip_code = customer_zip_code_prefix
    GROUP BY ALL
), shops AS (
    SELECT seller_id, lat, lng FROM silver_sellers JOIN zip_centres ON zip_code = seller_zip_code_prefix
), distances AS (
    SELECT zip_code, buyer_count, seller_id,
           2 * 6371 * asin(sqrt(sin(radians(s.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - a.lng) / 2) ** 2)) AS km
    FROM areas a LEFT JOIN shops s ON true
)
SELECT zip_code, buyer_count, first(seller_id ORDER BY km, seller_id) AS nearest_seller_id,
       min(km) AS nearest_km, count(*) FILTER (km <= 50) AS sellers_within_50km
FROM distances
GROUP BY ALL
