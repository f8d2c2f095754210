SELECT * FROM raw_geolocation WHERE COLUMNS(*) IS NOT NULL
