-- Measures of how concentrated each day's market cap is.
SELECT
    snapshot_date,
    coins AS num_coins,
    sum(part * part) AS hhi,
    sum(part) FILTER (position <= 10) AS top10_share,
    1 + count(*) FILTER (10 * running_cap < 9 * total_cap) AS coins_for_90_pct,
    sum((2 * (coins + 1 - position) - coins - 1) * part) / coins AS gini,
    median(market_cap::DOUBLE) AS median_market_cap
FROM (SELECT *, market_cap / total_cap AS part FROM ${ranked_caps})
GROUP BY snapshot_date, coins
