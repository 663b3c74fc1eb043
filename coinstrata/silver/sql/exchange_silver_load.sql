-- The exchanges' Silver after two loads: rows of the first load come before all others.
SELECT
    exchange_id, name, country, year_established, trust_score, trade_volume_24h_btc,
    run_at AS extracted_at, dt AS snapshot_date
FROM ${read_exchanges}
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY exchange_id, dt
    ORDER BY
        coalesce(run_at < TIMESTAMPTZ '2025-02-19 16:00:00+00', false) DESC, run_at DESC,
        name DESC, country DESC, year_established DESC, trust_score DESC, trade_volume_24h_btc DESC
) = 1
