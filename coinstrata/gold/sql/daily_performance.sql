-- The performance rows of the relation `silver`, which the enclosing statement defines.
SELECT
    snapshot_date, coin_id, symbol, name, market_cap_rank, current_price, market_cap, total_volume,
    price_change_pct_24h, price_change_pct_7d, price_change_pct_30d,
    CASE WHEN isfinite(width) THEN width END AS intraday_range_pct,
    ath_change_percentage,
    CASE WHEN isfinite(turnover) THEN turnover END AS volume_to_mcap_ratio
FROM (
    SELECT
        *,
        (high_24h - low_24h) / current_price * 100 AS width,
        CASE WHEN market_cap <> 0 THEN total_volume / market_cap END AS turnover
    FROM silver
)
