WITH usual AS (
    SELECT DISTINCT ON (zip) geolocation_zip_code_prefix AS zip, geolocation_city AS usual_city
    FROM silver_geolocation
    WHERE geolocation_city <> ''
    GROUP BY zip, usual_city
    ORDER BY zip, count(*) DESC, usual_city
), paired AS (
    SELECT customer_id, customer_unique_id, customer_city AS city, usual_city,
           array_to_string(list_distinct(string_split(city || usual_city, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM silver_customers
    LEFT JOIN usual ON zip = customer_zip_code_prefix
)
-- levenshtein counts bytes here, so each letter of a pair is first given a byte of its own.
SELECT customer_id, customer_unique_id, city, usual_city,
       levenshtein(translate(city, letters, bytes), translate(usual_city, letters, bytes))::INTEGER
           AS edit_distance,
       if(edit_distance <= 2 OR city IS NULL OR city = '', usual_city, city) AS repaired_city
FROM paired
