-- The sizes of Silver and Gold per day after one undisturbed run.
SELECT
    snapshot_date,
    num_coins AS silver_rows,
    num_coins - coalesce(known_rows, 0) AS added_rows,
    num_coins AS performance_rows,
    num_coins,
    total_market_cap
FROM ${loaded_overview}
LEFT JOIN (SELECT snapshot_date, count(*) AS known_rows FROM market_history GROUP BY snapshot_date)
    USING (snapshot_date)
