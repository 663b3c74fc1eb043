-- Each day's change in total cap, by its causes.
WITH used AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS step
    FROM market_history
    WHERE market_cap > 0
),
effects AS (
    SELECT
        max(today.snapshot_date) AS snapshot_date,
        max(eve.snapshot_date) AS previous_date,
        (sum(today.market_cap) - sum(eve.market_cap))::BIGINT AS total_change,
        coalesce(sum(today.market_cap) FILTER (eve.coin_id IS NULL), 0)::BIGINT AS entered_cap,
        coalesce(sum(eve.market_cap) FILTER (today.coin_id IS NULL), 0)::BIGINT AS exited_cap,
        coalesce(sum(eve.market_cap * (today.current_price / eve.current_price - 1)), 0)
            AS price_effect
    FROM used AS today
    FULL JOIN used AS eve ON eve.coin_id = today.coin_id AND eve.step + 1 = today.step
    GROUP BY coalesce(today.step, eve.step + 1)
)
SELECT *, total_change - entered_cap + exited_cap - price_effect AS supply_effect
FROM effects
WHERE total_change IS NOT NULL
