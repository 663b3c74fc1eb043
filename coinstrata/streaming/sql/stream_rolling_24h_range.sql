-- The range of the pushed prices in 24-hour windows that start every six hours.
SELECT
    coin_id,
    to_timestamp((floor(epoch(last_updated) / 21600) - back) * 21600) AS window_start,
    max(current_price) AS high_24h,
    min(current_price) AS low_24h,
    last(current_price ORDER BY last_updated, message_id) AS last_price,
    (high_24h - low_24h) / last_price * 100 AS intraday_range_pct
FROM (SELECT *, unnest(range(4)) AS back FROM ${pushed_quotes})
GROUP BY coin_id, window_start
