-- The ten highest and ten lowest reported changes per day and horizon.
WITH changes AS (
    SELECT
        snapshot_date, coin_id, symbol,
        unnest(['24h', '7d', '30d']) AS horizon,
        unnest([price_change_pct_24h, price_change_pct_7d, price_change_pct_30d]) AS change_pct
    FROM market_history
)
SELECT
    snapshot_date, horizon, side,
    row_number() OVER (
        PARTITION BY snapshot_date, horizon, side
        ORDER BY CASE WHEN side = 'gainer' THEN change_pct END DESC, change_pct, coin_id
    ) AS position,
    coin_id, symbol, change_pct
FROM (SELECT *, unnest(['gainer', 'loser']) AS side FROM changes WHERE change_pct IS NOT NULL)
QUALIFY position <= 10
