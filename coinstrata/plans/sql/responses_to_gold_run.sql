-- The performance rows that the landed responses lead to.
WITH bronze_markets AS (SELECT * EXCLUDE (dt) FROM ${ingest_market_snapshots}),
silver AS (SELECT * FROM ${silver_reprocess_history})
SELECT * FROM ${daily_performance}
