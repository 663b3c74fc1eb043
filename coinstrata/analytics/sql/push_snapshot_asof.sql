-- Each pushed quote with its coin's last extracted price of the 24 hours before.
WITH extracted AS (
    SELECT coin_id, run_at, max(current_price) AS run_price
    FROM ${read_bronze}
    WHERE current_price > 0 AND run_at IS NOT NULL
    GROUP BY coin_id, run_at
)
SELECT
    message_id,
    quote.coin_id,
    last_updated,
    current_price,
    CASE WHEN run_at >= last_updated - INTERVAL 24 HOURS THEN run_at END AS snapshot_at,
    CASE WHEN snapshot_at IS NOT NULL THEN run_price END AS snapshot_price,
    current_price / snapshot_price AS price_ratio
FROM ${pushed_quotes} AS quote
ASOF LEFT JOIN extracted ON extracted.coin_id = quote.coin_id AND last_updated >= run_at
