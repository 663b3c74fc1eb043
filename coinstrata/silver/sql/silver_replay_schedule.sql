-- For each key, the first successful run that saw it and the row that this run took.
WITH sent AS (
    SELECT file_name, min(requested_at) AS sent_at
    FROM ${named_uploads}
    WHERE size_bytes IS NOT NULL
    GROUP BY file_name
),
arrivals AS (
    SELECT coin_id, dt, run_at, current_price, coalesce(sent_at, run_at) AS arrived_at
    FROM ${read_bronze}
    LEFT JOIN sent USING (file_name)
    WHERE coin_id IS NOT NULL AND current_price > 0 AND dt IS NOT NULL AND run_at IS NOT NULL
),
taken AS (
    SELECT coin_id, dt, run_id, run_at AS extracted_at, current_price
    FROM arrivals
    JOIN transform_runs ON outcome = 'succeeded' AND arrived_at <= started_at
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, dt ORDER BY started_at, run_id, run_at DESC, current_price DESC
    ) = 1
)
SELECT
    coin_id, dt AS snapshot_date, run_id, extracted_at, taken.current_price,
    count(*) FILTER (run_at > extracted_at) AS newer_rows
FROM taken
JOIN arrivals USING (coin_id, dt)
GROUP BY ALL
