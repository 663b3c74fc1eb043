-- Totals for every combination of month, tier and direction.
SELECT
    coalesce(row_month, 'all') AS month_label,
    coalesce(rank_tier, 'all') AS tier,
    coalesce(row_direction, 'all') AS direction,
    count(*) AS row_count,
    count(DISTINCT coin_id) AS distinct_coins,
    sum(total_volume)::BIGINT AS total_volume,
    avg(price_change_pct_24h) AS avg_price_change_24h
FROM (
    SELECT
        *,
        strftime(snapshot_date, '%Y-%m') AS row_month,
        CASE sign(price_change_pct_24h)
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' ELSE 'unknown'
        END AS row_direction
    FROM ${tiered_history}
)
GROUP BY CUBE (row_month, rank_tier, row_direction)
HAVING count(*) > 0
