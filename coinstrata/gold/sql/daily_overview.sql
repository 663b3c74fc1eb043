-- The daily overview of the relation `silver`, which the enclosing statement defines.
SELECT
    snapshot_date,
    sum(market_cap)::BIGINT AS total_market_cap,
    sum(total_volume)::BIGINT AS total_volume_24h,
    count(*) AS num_coins,
    100 * coalesce(max(market_cap) FILTER (coin_id = 'bitcoin'), 0)::DOUBLE
        / nullif(total_market_cap, 0) AS btc_dominance_pct,
    100 * coalesce(max(market_cap) FILTER (coin_id = 'ethereum'), 0)::DOUBLE
        / nullif(total_market_cap, 0) AS eth_dominance_pct,
    avg(change) AS avg_price_change_24h,
    first(symbol ORDER BY change DESC NULLS LAST, coin_id) AS top_gainer_symbol,
    first(change ORDER BY change DESC NULLS LAST, coin_id) AS top_gainer_pct_24h,
    first(symbol ORDER BY change NULLS FIRST, coin_id) AS top_loser_symbol,
    first(change ORDER BY change NULLS FIRST, coin_id) AS top_loser_pct_24h
FROM (SELECT *, price_change_pct_24h AS change FROM silver)
GROUP BY snapshot_date
