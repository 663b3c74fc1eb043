-- Extractor and daily-job activity on every day of the job's lifetime.
WITH transforms AS (
    SELECT
        timezone('UTC', started_at)::DATE AS run_date,
        count(*) AS started,
        count(*) FILTER (outcome = 'succeeded') AS succeeded
    FROM transform_runs
    GROUP BY run_date
),
calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM transforms
),
instants AS (
    SELECT timezone('UTC', run_at)::DATE AS run_date, epoch_us(run_at) AS micros, count(*) AS size
    FROM ${read_bronze}
    WHERE run_at IS NOT NULL
    GROUP BY run_at
    UNION ALL
    SELECT run_date, unnest([epoch_us(run_date), epoch_us(run_date + 1)]), 0 FROM calendar
),
gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY run_date ORDER BY micros) AS gap FROM instants
)
SELECT
    run_date,
    sum(size)::BIGINT AS bronze_rows,
    count(*) FILTER (size > 0) AS extract_runs,
    max(gap) // 1000000 AS longest_gap_seconds,
    coalesce(started, 0) AS transforms_started,
    coalesce(succeeded, 0) AS transforms_succeeded,
    CASE
        WHEN bronze_rows = 0 THEN 'no_data'
        WHEN transforms_succeeded = 0 THEN 'not_transformed'
        ELSE 'ok'
    END AS status
FROM calendar
JOIN gaps USING (run_date)
LEFT JOIN transforms USING (run_date)
GROUP BY run_date, started, succeeded
