-- The overview after the daily job, with each day's performance and Bronze rows.
SELECT overview.*, num_coins AS performance_rows, rows_loaded
FROM ${loaded_overview} AS overview
LEFT JOIN (SELECT dt, count(*) AS rows_loaded FROM ${read_bronze} GROUP BY dt)
    ON dt = overview.snapshot_date
