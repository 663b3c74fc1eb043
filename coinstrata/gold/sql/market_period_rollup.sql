-- The market per week and per month.
WITH periods AS (
    SELECT *, unnest(['week', 'month']) AS grain
    FROM (
        SELECT *, (sum(market_cap) OVER (PARTITION BY snapshot_date))::BIGINT AS day_cap
        FROM market_history
    )
)
SELECT
    grain,
    date_trunc(grain, snapshot_date)::DATE AS period_start,
    count(DISTINCT snapshot_date) AS day_count,
    count(DISTINCT coin_id) AS distinct_coins,
    first(day_cap ORDER BY snapshot_date) AS open_market_cap,
    last(day_cap ORDER BY snapshot_date) AS close_market_cap,
    max(day_cap) AS high_market_cap,
    min(day_cap) AS low_market_cap,
    sum(total_volume)::BIGINT AS total_volume,
    avg(price_change_pct_24h) AS avg_price_change_24h
FROM periods
GROUP BY grain, period_start
