-- Weekly candles per coin.
SELECT
    coin_id,
    date_trunc('week', snapshot_date)::DATE AS week_start,
    first(current_price ORDER BY snapshot_date) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    last(current_price ORDER BY snapshot_date) AS close_price,
    count(*) AS day_count,
    sum(total_volume)::BIGINT AS total_volume,
    avg(market_cap) AS avg_market_cap
FROM market_history
GROUP BY coin_id, week_start
