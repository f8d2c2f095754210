WITH tallies AS (
    SELECT table_name, column_name, cells[position] AS value, count(cells) AS copies
    FROM raw_columns
    LEFT JOIN raw_rows USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(copies)::BIGINT AS row_count,
       coalesce(max(copies) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM tallies
GROUP BY ALL
