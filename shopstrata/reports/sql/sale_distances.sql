SELECT sales_wide.*,
       2 * 6371 * asin(sqrt(sin(radians(c.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2)) AS km
FROM sales_wide
LEFT JOIN zip_centres s ON s.zip_code = seller_zip
LEFT JOIN zip_centres c ON c.zip_code = customer_zip
