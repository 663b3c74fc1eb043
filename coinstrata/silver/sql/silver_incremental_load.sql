-- The history with the rows that were pending.
SELECT * FROM market_history
UNION ALL
SELECT * FROM ${silver_pending_rows}
