-- Each run's file path, and whether another run has the same.
SELECT *, count(object_path) OVER (PARTITION BY object_path) > 1 AS path_shared
FROM (
    SELECT
        extracted_at,
        run_at,
        count(*) AS row_count,
        'coins_markets/dt=' || strftime(timezone('UTC', run_at), '%Y-%m-%d/') || file_name
            AS object_path
    FROM ${read_bronze}
    GROUP BY extracted_at, run_at, file_name
)
