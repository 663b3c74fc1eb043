-- Each pushed quote with its coin's last snapshot of an earlier day.
SELECT
    message_id,
    quote.coin_id,
    quote.current_price,
    snapshot_date,
    symbol,
    daily.current_price AS snapshot_price,
    (quote.current_price / daily.current_price - 1) * 100 AS change_pct
FROM ${pushed_quotes} AS quote
ASOF LEFT JOIN market_history AS daily
    ON daily.coin_id = quote.coin_id AND timezone('UTC', quote.last_updated)::DATE > snapshot_date
