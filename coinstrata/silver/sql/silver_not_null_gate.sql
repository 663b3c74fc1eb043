-- For each run, its staged rows and whether all of them have a readable date.
SELECT
    extracted_at,
    run_at,
    count(*) FILTER (staged) AS staged_rows,
    count(*) FILTER (staged AND dt IS NULL) AS null_dates,
    count(last_updated) FILTER (staged AND quoted_at IS NULL) AS lost_update_times,
    null_dates = 0 AS accepted
FROM (SELECT *, coin_id IS NOT NULL AND current_price > 0 AS staged FROM ${read_bronze})
GROUP BY extracted_at, run_at
