-- Reported changes beside those between stored prices.
SELECT
    later.coin_id,
    later.snapshot_date,
    horizon_days,
    (later.current_price / earlier.current_price - 1) * 100 AS computed_pct,
    reported_pct,
    abs(computed_pct - reported_pct) > 5 AS mismatch
FROM (
    SELECT
        *,
        unnest([1, 7, 30]) AS horizon_days,
        unnest([price_change_pct_24h, price_change_pct_7d, price_change_pct_30d]) AS reported_pct
    FROM market_history
) AS later
JOIN market_history AS earlier
    ON earlier.coin_id = later.coin_id AND earlier.snapshot_date = later.snapshot_date - horizon_days
