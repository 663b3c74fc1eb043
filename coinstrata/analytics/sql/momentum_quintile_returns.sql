-- Next-week returns per daily fifth of the 30-day change.
WITH sorted AS (
    SELECT
        *,
        5 * (row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct_30d, coin_id) - 1)
            // count(*) OVER (PARTITION BY snapshot_date) + 1 AS fifth
    FROM market_history
    WHERE price_change_pct_30d IS NOT NULL
)
SELECT
    sorted.snapshot_date,
    fifth::INTEGER AS quintile,
    count(*) AS coin_count,
    count(later.coin_id) AS priced_count,
    avg((later.current_price / sorted.current_price - 1) * 100) AS mean_forward_pct,
    median((later.current_price / sorted.current_price - 1) * 100) AS median_forward_pct
FROM sorted
LEFT JOIN market_history AS later
    ON later.coin_id = sorted.coin_id AND later.snapshot_date = sorted.snapshot_date + 7
GROUP BY 1, 2
