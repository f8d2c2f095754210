SELECT substr(table_name, 5) AS table_name, column_name, ordinal_position AS position
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_')
