-- The overview after two loads: the raw snapshots, then the rows of the landed responses.
WITH market_history AS (SELECT * FROM ${silver_reprocess_history}),
arrived AS (SELECT * FROM ${ingest_market_snapshots})
SELECT *, snapshot_date IN (SELECT dt FROM arrived) AS reprocessed
FROM (
    WITH bronze_markets AS (SELECT * EXCLUDE (dt) FROM arrived)
    SELECT * FROM ${loaded_overview}
)
