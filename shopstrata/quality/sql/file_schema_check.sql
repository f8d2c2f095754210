WITH headers AS (
    SELECT file_id, source_name,
           if(source_name = 'order_items',
              ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date',
               'price', 'freight_value'],
              ['review_id', 'order_id', 'review_score', 'review_comment_title',
               'review_comment_message', 'review_creation_date', 'review_answer_timestamp']
           ) AS expected,
           [regexp_replace(name, '^"(.*)"$', '\1')
            FOR name IN string_split(regexp_replace(csv_text, '^\x{FEFF}|\r?\n.*', '', 'gs'), ',')
           ] AS names
    FROM csv_drops
    WHERE source_name IN ('order_items', 'order_reviews')
)
SELECT file_id, source_name,
       coalesce(array_to_string(list_sort([e FOR e IN expected IF e NOT IN names]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([n FOR n IN names IF n <> '' AND n NOT IN expected])), ','), '')
           AS extra_columns,
       list_sort([n FOR n IN names IF n IN expected]) = list_sort(expected) AS accepted
FROM headers
