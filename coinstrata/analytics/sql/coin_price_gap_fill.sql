-- A carried and an interpolated price for every day of each coin's span.
WITH calendar AS (
    SELECT
        coin_id,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM market_history
    GROUP BY coin_id
)
SELECT
    calendar.coin_id,
    calendar.snapshot_date,
    earlier.current_price AS carried_price,
    earlier.current_price + (later.current_price - earlier.current_price)
        * (calendar.snapshot_date - earlier.snapshot_date)
        / greatest(later.snapshot_date - earlier.snapshot_date, 1) AS interpolated_price,
    (calendar.snapshot_date - earlier.snapshot_date)::INTEGER AS days_stale
FROM calendar
ASOF JOIN market_history AS earlier
    ON earlier.coin_id = calendar.coin_id AND calendar.snapshot_date >= earlier.snapshot_date
ASOF JOIN market_history AS later
    ON later.coin_id = calendar.coin_id AND calendar.snapshot_date <= later.snapshot_date
