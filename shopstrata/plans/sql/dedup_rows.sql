SELECT DISTINCT * FROM raw_geolocation
