-- Two readers see Gold of the history, and the third sees Gold of the loaded Silver.
WITH seen AS (
    SELECT unnest(['after_stop', 'across_publish']) AS reader, snapshot_date, market_cap
    FROM market_history
    UNION ALL
    SELECT 'after_publish', snapshot_date, market_cap FROM ${silver_incremental_load}
)
SELECT
    reader,
    snapshot_date,
    count(*) AS num_coins,
    sum(market_cap)::BIGINT AS total_market_cap,
    num_coins AS performance_rows,
    total_market_cap AS performance_market_cap
FROM seen
GROUP BY reader, snapshot_date
