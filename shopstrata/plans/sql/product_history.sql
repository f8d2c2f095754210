WITH marked AS (
    SELECT *, load_number - row_number() OVER (
        PARTITION BY product_id, category, product_name_lenght, product_description_lenght,
                     product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
                     product_width_cm
        ORDER BY load_number) AS run
    FROM cleaned_loads
), runs AS (
    SELECT * EXCLUDE (load_number), min(load_number) AS first_load, max(load_number) AS last_load
    FROM marked GROUP BY ALL
)
SELECT product_id, opening.loaded_at AS valid_from, closing.loaded_at AS valid_to,
       runs.* EXCLUDE (product_id, run, first_load, last_load)
FROM runs
JOIN numbered_loads opening ON opening.load_number = first_load
LEFT JOIN numbered_loads closing ON closing.load_number = last_load + 1
