SELECT zip_code, median(y) AS lat, median(x) AS lng, count(*) AS point_count
FROM (
    SELECT geolocation_zip_code_prefix AS zip_code,
           as_double(geolocation_lat) AS y, as_double(geolocation_lng) AS x
    FROM silver_geolocation
)
WHERE y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180
GROUP BY ALL
