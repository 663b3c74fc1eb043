-- The history after later runs have corrected it and new keys have been added.
WITH changes AS (
    SELECT fresh.*, CASE WHEN kept.coin_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM ${silver_reprocess_history} AS fresh
    LEFT JOIN market_history AS kept
        ON kept.coin_id = fresh.coin_id AND kept.snapshot_date = fresh.snapshot_date
    WHERE kept.coin_id IS NULL
        OR fresh.extracted_at > coalesce(kept.extracted_at, TIMESTAMPTZ '-infinity')
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM market_history ANTI JOIN changes USING (coin_id, snapshot_date)
