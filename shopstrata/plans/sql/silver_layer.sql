SELECT table_name, total AS rows_read,
       if(table_name = 'products', (SELECT count(*) FROM translated_products), valid)
           AS rows_before_dedup,
       kept AS rows_written,
       if(table_name = 'products', (SELECT count(*) FROM translated_products), valid) - kept
           AS rows_dropped
FROM cleaning_counts
