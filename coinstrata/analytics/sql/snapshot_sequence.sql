-- The history's dates, numbered, each with the one before.
SELECT
    snapshot_date,
    row_number() OVER (ORDER BY snapshot_date) AS snapshot_number,
    lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
FROM (SELECT DISTINCT snapshot_date FROM market_history)
