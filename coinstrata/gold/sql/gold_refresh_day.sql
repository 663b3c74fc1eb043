-- The history's overview, in which only the two default days reflect the load.
SELECT * FROM ${loaded_overview}
WHERE snapshot_date IN (DATE '2025-03-03', DATE '2025-03-04')
UNION ALL
SELECT * FROM ${gold_market_overview_daily}
WHERE snapshot_date NOT IN (DATE '2025-03-03', DATE '2025-03-04')
