SELECT DISTINCT * FROM raw_category_name_translate WHERE COLUMNS(*) IS NOT NULL
