-- Volumes of at least three times the coin's average over the 30 days before.
SELECT
    today.coin_id,
    today.snapshot_date,
    today.total_volume,
    count(earlier.total_volume) AS baseline_days,
    avg(earlier.total_volume) AS baseline_volume,
    today.total_volume / baseline_volume AS spike_ratio,
    today.price_change_pct_24h
FROM market_history AS today
JOIN market_history AS earlier
    ON earlier.coin_id = today.coin_id
    AND today.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 30
GROUP BY 1, 2, 3, 7
HAVING baseline_days >= 10
    AND baseline_volume > 0
    AND today.total_volume::HUGEINT * baseline_days >= 3 * sum(earlier.total_volume)
