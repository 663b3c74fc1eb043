-- Each coin's unbroken series of snapshots.
WITH numbered AS (
    SELECT
        *,
        snapshot_number - row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS missed
    FROM market_history
    JOIN ${snapshot_sequence} USING (snapshot_date)
)
SELECT
    coin_id,
    row_number() OVER (PARTITION BY coin_id ORDER BY missed) AS spell_number,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count(*) AS snapshot_count,
    min(market_cap_rank) AS best_rank,
    max(snapshot_date) = (SELECT max(snapshot_date) FROM market_history) AS is_open
FROM numbered
GROUP BY coin_id, missed
