-- Where each day's raw rows lie. From 1 March on, the load leaves no key pending.
WITH days AS (
    SELECT
        dt,
        count(*) AS raw_rows,
        count(DISTINCT coin_id) FILTER (
            current_price > 0 AND dt < DATE '2025-03-01' AND known IS NULL) AS pending_keys
    FROM ${read_bronze}
    LEFT JOIN (SELECT DISTINCT coin_id, snapshot_date AS dt, true AS known FROM market_history)
        USING (coin_id, dt)
    GROUP BY dt
)
SELECT
    dt,
    CASE
        WHEN dt IS NULL OR dt >= DATE '2025-03-15' THEN 'live'
        WHEN pending_keys > 0 THEN 'held'
        ELSE 'archived'
    END AS status,
    pending_keys,
    if(status = 'archived', 0, raw_rows) AS live_rows,
    raw_rows - live_rows AS archived_rows
FROM days
