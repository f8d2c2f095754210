SELECT DISTINCT * REPLACE (normalized(geolocation_city) AS geolocation_city)
FROM raw_geolocation
WHERE COLUMNS(*) IS NOT NULL
