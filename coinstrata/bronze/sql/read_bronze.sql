-- Every Bronze row with its date and times read; unreadable text gives null.
SELECT
    *,
    CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{1,2}-\d{1,2}')
        THEN try_cast(snapshot_date AS DATE) END AS dt,
    CASE WHEN regexp_full_match(
            extracted_at, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(extracted_at AS TIMESTAMPTZ) END AS run_at,
    CASE WHEN regexp_full_match(
            last_updated, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(last_updated AS TIMESTAMPTZ) END AS quoted_at,
    'coins_markets_' || strftime(timezone('UTC', run_at), '%Y%m%dT%H%M%SZ.parquet') AS file_name
FROM bronze_markets
