-- The rows with a cap, numbered per day from the largest, with running and daily totals.
SELECT
    snapshot_date, coin_id, market_cap, current_price,
    row_number() OVER by_cap AS position,
    sum(market_cap) OVER by_cap AS running_cap,
    sum(market_cap) OVER (PARTITION BY snapshot_date) AS total_cap,
    count(*) OVER (PARTITION BY snapshot_date) AS coins
FROM market_history
WHERE market_cap > 0
WINDOW by_cap AS (PARTITION BY snapshot_date ORDER BY market_cap DESC, coin_id)
