-- The decision on each request to publish a run file.
SELECT
    upload_id,
    file_name,
    CASE
        WHEN size_bytes IS NULL THEN 'missing_file'
        WHEN NOT well_named THEN 'bad_name'
        WHEN row_number() OVER (
            PARTITION BY file_name, size_bytes IS NULL ORDER BY requested_at, upload_id
        ) > 1 THEN 'repeat'
        ELSE 'published'
    END AS status,
    CASE WHEN size_bytes IS NOT NULL AND well_named
        THEN file_name[15:18] || '-' || file_name[19:20] || '-' || file_name[21:22] END AS dt,
    'coins_markets/dt=' || dt || '/' || file_name AS object_path
FROM ${named_uploads}
