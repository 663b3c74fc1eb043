-- The history with the default range of days rebuilt from Bronze.
WITH rebuilt AS (
    SELECT * FROM ${silver_reprocess_history}
    WHERE snapshot_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-05'
)
SELECT * FROM rebuilt
UNION ALL
SELECT * FROM market_history ANTI JOIN rebuilt USING (snapshot_date)
