-- The valid Bronze rows with typed times and date.
SELECT
    * EXCLUDE (dt, run_at, quoted_at, file_name)
    REPLACE (quoted_at AS last_updated, run_at AS extracted_at, dt AS snapshot_date)
FROM ${read_bronze}
WHERE coin_id IS NOT NULL AND current_price > 0 AND dt IS NOT NULL
