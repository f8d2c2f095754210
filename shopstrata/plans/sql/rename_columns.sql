SELECT * FROM raw_geolocation AS renamed(zip_code, lat, lng, city, state)
