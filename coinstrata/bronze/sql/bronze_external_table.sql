-- Every Bronze row with its partition date.
SELECT * EXCLUDE (run_at, quoted_at, file_name) FROM ${read_bronze}
