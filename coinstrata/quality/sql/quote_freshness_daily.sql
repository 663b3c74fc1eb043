-- The age of each day's quotes when they were extracted.
SELECT
    dt AS snapshot_date,
    count(*) AS row_count,
    count(*) - count(age) AS undated_rows,
    count(*) FILTER (age < 0) AS future_rows,
    count(*) FILTER (age > 3600) AS stale_rows,
    median(age) AS median_age_seconds,
    max(age) AS max_age_seconds
FROM (SELECT dt, (epoch_us(run_at) - epoch_us(quoted_at)) / 1e6 AS age FROM ${read_bronze})
WHERE dt IS NOT NULL
GROUP BY dt
