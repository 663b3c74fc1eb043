-- Each coin's lifetime and last quote.
SELECT
    coin_id,
    min(snapshot_date) OVER so_far AS first_date,
    snapshot_date AS last_date,
    count(*) OVER so_far AS day_count,
    symbol, name, current_price, market_cap, market_cap_rank,
    (current_price / first_value(current_price) OVER so_far - 1) * 100 AS return_since_first_pct,
    snapshot_date = max(snapshot_date) OVER () AS is_listed
FROM market_history
WINDOW so_far AS (PARTITION BY coin_id ORDER BY snapshot_date)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY coin_id)
