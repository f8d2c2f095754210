WITH keyed AS (
    SELECT table_name, cells[1] AS key_1, if(pair, cells[2], NULL) AS key_2,
           count(*) AS row_count, list(DISTINCT cells) AS versions
    FROM (SELECT *, table_name NOT IN ('order_reviews', 'products', 'sellers') AS pair FROM raw_rows)
    WHERE table_name NOT IN ('geolocation', 'category_name_translate')
      AND cells[1] IS NOT NULL AND (NOT pair OR cells[2] IS NOT NULL)
    GROUP BY ALL
)
SELECT table_name, key_1, key_2, row_count, len(versions) AS version_count,
       string_agg(column_name, ',' ORDER BY position) AS differing_columns
FROM keyed
JOIN raw_columns USING (table_name)
WHERE len([1 FOR v IN versions IF v[position] IS DISTINCT FROM versions[1][position]]) > 0
GROUP BY ALL
