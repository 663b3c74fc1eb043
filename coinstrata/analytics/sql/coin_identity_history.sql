-- The periods in which a coin kept its symbol and name.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY coin_id, symbol, name ORDER BY snapshot_date) AS island
    FROM market_history
)
SELECT
    coin_id,
    row_number() OVER in_order AS version_number,
    symbol,
    name,
    min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER in_order AS valid_to,
    count(*) AS row_count
FROM numbered
GROUP BY coin_id, symbol, name, island
WINDOW in_order AS (PARTITION BY coin_id ORDER BY min(snapshot_date))
