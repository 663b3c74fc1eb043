-- The market at each whole hour, from each coin's latest quote of the 24 hours before.
WITH candidates AS (
    SELECT *, to_timestamp((floor(epoch(extracted_at) / 3600) + unnest(range(25))) * 3600) AS as_of
    FROM (
        SELECT coin_id, run_at AS extracted_at, market_cap, total_volume
        FROM ${read_bronze}
        WHERE coin_id IS NOT NULL AND current_price > 0 AND run_at IS NOT NULL
    )
),
standing AS (
    SELECT * FROM candidates
    WHERE extracted_at <= as_of AND extracted_at > as_of - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY as_of, coin_id ORDER BY extracted_at DESC, market_cap DESC, total_volume DESC
    ) = 1
)
SELECT
    as_of,
    count(*) AS num_coins,
    count(*) FILTER (extracted_at > as_of - INTERVAL 1 HOUR) AS fresh_coins,
    sum(market_cap)::BIGINT AS total_market_cap,
    sum(total_volume)::BIGINT AS total_volume_24h,
    100 * coalesce(max(market_cap) FILTER (coin_id = 'bitcoin'), 0)::DOUBLE
        / nullif(total_market_cap, 0) AS btc_dominance_pct
FROM standing
GROUP BY as_of
