-- Each coin's daily position, share and cumulative share.
WITH ranked AS (SELECT * FROM ${ranked_caps})
SELECT
    today.snapshot_date,
    today.coin_id,
    today.position,
    100 * today.market_cap::DOUBLE / today.total_cap AS dominance_pct,
    100 * today.running_cap / today.total_cap AS cumulative_pct,
    earlier.position - today.position AS position_gain_7d
FROM ranked AS today
LEFT JOIN ranked AS earlier
    ON earlier.coin_id = today.coin_id AND earlier.snapshot_date = today.snapshot_date - 7
