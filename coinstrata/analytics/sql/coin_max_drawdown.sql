-- Each coin's deepest fall from a peak.
WITH peaks AS (
    SELECT *, max(current_price) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS peak
    FROM market_history
),
troughs AS (
    SELECT coin_id, peak, current_price / peak AS ratio, snapshot_date AS trough_date
    FROM peaks
    WHERE current_price < peak
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY ratio, snapshot_date) = 1
)
SELECT
    coin_id,
    coalesce((1 - ratio) * 100, 0) AS max_drawdown_pct,
    min(snapshot_date) FILTER (current_price = peak) AS peak_date,
    trough_date,
    min(snapshot_date) FILTER (current_price >= peak AND snapshot_date > trough_date)
        AS recovery_date
FROM market_history
LEFT JOIN troughs USING (coin_id)
GROUP BY coin_id, ratio, trough_date
