-- Each run file's rows and uploads.
WITH files AS (
    SELECT file_name, count(*) AS row_count, floor(epoch(min(run_at))) AS named_second
    FROM ${read_bronze}
    WHERE run_at IS NOT NULL
    GROUP BY file_name
),
sent AS (
    SELECT file_name, count(*) AS uploads, min(requested_at) AS first_upload_at
    FROM ${named_uploads}
    WHERE size_bytes IS NOT NULL AND well_named
    GROUP BY file_name
)
SELECT
    file_name,
    coalesce(row_count, 0) AS bronze_rows,
    coalesce(uploads, 0) AS upload_count,
    first_upload_at,
    CASE
        WHEN uploads IS NULL THEN 'not_logged'
        WHEN row_count IS NULL THEN 'no_rows'
        WHEN first_upload_at > to_timestamp(named_second + 1800) THEN 'late'
        ELSE 'on_time'
    END AS status
FROM files
FULL JOIN sent USING (file_name)
