SELECT table_name, total - valid AS invalid_rows, valid - keyed AS null_key_rows,
       keyed - kept AS duplicate_rows, kept AS kept_rows
FROM cleaning_counts
