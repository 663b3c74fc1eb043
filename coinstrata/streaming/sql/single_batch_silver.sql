-- Silver's keys and their origin when all of Bronze arrives in one batch.
SELECT
    coin_id,
    snapshot_date,
    CASE WHEN known.current_price IS NULL THEN 'stream' ELSE 'history' END AS origin,
    loaded.current_price,
    loaded.market_cap,
    loaded.extracted_at
FROM ${silver_incremental_load} AS loaded
LEFT JOIN market_history AS known USING (coin_id, snapshot_date)
