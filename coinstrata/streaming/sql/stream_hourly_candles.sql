-- Hourly candles of the pushed prices.
SELECT
    coin_id,
    to_timestamp(floor(epoch(last_updated) / 3600) * 3600) AS hour_start,
    first(current_price ORDER BY last_updated, message_id) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    last(current_price ORDER BY last_updated, message_id) AS close_price,
    count(*) AS quote_count
FROM ${pushed_quotes}
GROUP BY coin_id, hour_start
