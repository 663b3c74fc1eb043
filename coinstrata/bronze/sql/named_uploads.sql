-- Every upload request with its file name and whether that is a run file's.
SELECT
    *,
    string_split(local_path, '/')[-1] AS file_name,
    regexp_full_match(file_name, 'coins_markets_\d{8}T\d{6}Z\.parquet') AS well_named
FROM bronze_uploads
