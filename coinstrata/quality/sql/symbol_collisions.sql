-- The symbols that several coins hold on a day.
SELECT
    snapshot_date,
    trim(symbol, ' ') AS symbol,
    count(*) AS coin_count,
    first(coin_id ORDER BY market_cap DESC NULLS LAST, coin_id) AS leading_coin_id,
    sum(market_cap)::BIGINT AS total_market_cap
FROM market_history
WHERE trim(symbol, ' ') <> ''
GROUP BY 1, 2
HAVING count(*) > 1
