-- Exponential moving averages and relative strength, one row after another.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT
        coin_id, snapshot_date, current_price,
        row_number() OVER in_order AS step,
        current_price - lag(current_price) OVER in_order AS rise
    FROM market_history
    WINDOW in_order AS (PARTITION BY coin_id ORDER BY snapshot_date)
),
averages (coin_id, snapshot_date, step, ema_12, ema_26, gain, loss) AS (
    SELECT coin_id, snapshot_date, step, current_price, current_price, NULL::DOUBLE, NULL::DOUBLE
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT
        steps.coin_id, steps.snapshot_date, steps.step,
        ema_12 + (current_price - ema_12) * 2 / 13,
        ema_26 + (current_price - ema_26) * 2 / 27,
        coalesce(gain + (greatest(rise, 0) - gain) / 14, greatest(rise, 0)),
        coalesce(loss + (greatest(-rise, 0) - loss) / 14, greatest(-rise, 0))
    FROM averages
    JOIN steps ON steps.coin_id = averages.coin_id AND steps.step = averages.step + 1
)
SELECT coin_id, snapshot_date, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM averages
