WITH compared AS (
    SELECT coalesce(b.load_number, a.load_number + 1) AS load_number,
           coalesce(b.product_id, a.product_id) AS product_id,
           CASE WHEN a.product_id IS NULL THEN 'added' WHEN b.product_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               if(a.category IS DISTINCT FROM b.category, 'category', NULL),
               if(a.product_description_lenght IS DISTINCT FROM b.product_description_lenght,
                  'product_description_lenght', NULL),
               if(a.product_height_cm IS DISTINCT FROM b.product_height_cm, 'product_height_cm', NULL),
               if(a.product_length_cm IS DISTINCT FROM b.product_length_cm, 'product_length_cm', NULL),
               if(a.product_name_lenght IS DISTINCT FROM b.product_name_lenght,
                  'product_name_lenght', NULL),
               if(a.product_photos_qty IS DISTINCT FROM b.product_photos_qty,
                  'product_photos_qty', NULL),
               if(a.product_weight_g IS DISTINCT FROM b.product_weight_g, 'product_weight_g', NULL),
               if(a.product_width_cm IS DISTINCT FROM b.product_width_cm, 'product_width_cm', NULL)
           ) AS differing
    FROM cleaned_loads a
    FULL JOIN cleaned_loads b ON b.product_id = a.product_id AND b.load_number = a.load_number + 1
)
SELECT loaded_at, product_id, change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
JOIN numbered_loads USING (load_number)
WHERE load_number > 1 AND (change_type <> 'changed' OR differing <> '')
