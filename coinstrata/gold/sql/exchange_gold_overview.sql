-- Exchange trading per day, valued at the latest known bitcoin price.
WITH volumes AS (
    SELECT
        dt,
        exchange_id,
        first(trade_volume_24h_btc ORDER BY run_at DESC, trade_volume_24h_btc DESC) AS volume
    FROM ${read_exchanges}
    WHERE is_valid
    GROUP BY dt, exchange_id
),
prices AS (
    SELECT snapshot_date AS price_date, current_price FROM market_history WHERE coin_id = 'bitcoin'
)
SELECT
    dt AS snapshot_date,
    count(*) AS num_exchanges,
    sum(volume) AS total_volume_btc,
    sum(volume) * current_price AS total_volume_usd,
    price_date,
    first(exchange_id ORDER BY volume DESC, exchange_id) AS top_exchange_id,
    100 * max(volume) / sum(volume) AS top_share_pct
FROM volumes
ASOF LEFT JOIN prices ON dt >= price_date
GROUP BY dt, price_date, current_price
