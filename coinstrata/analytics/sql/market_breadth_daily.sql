-- Advancing and declining coins, and new 30-day highs and lows.
WITH compared AS (
    SELECT
        *,
        count(*) OVER recent >= 10 AND current_price > max(current_price) OVER recent AS new_high,
        count(*) OVER recent >= 10 AND current_price < min(current_price) OVER recent AS new_low
    FROM market_history
    WINDOW recent AS (
        PARTITION BY coin_id ORDER BY snapshot_date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    snapshot_date,
    count(*) FILTER (price_change_pct_24h > 0) AS advancers,
    count(*) FILTER (price_change_pct_24h < 0) AS decliners,
    count(*) FILTER (price_change_pct_24h = 0) AS unchanged,
    count(*) - count(price_change_pct_24h) AS unreported,
    (sum(advancers - decliners) OVER (ORDER BY snapshot_date))::BIGINT AS advance_decline_line,
    count(*) FILTER (new_high) AS new_highs,
    count(*) FILTER (new_low) AS new_lows
FROM compared
GROUP BY snapshot_date
