-- The chain-linked index of each snapshot's 250 largest coins.
WITH factors AS (
    SELECT
        calendar.snapshot_date,
        count(today.coin_id) AS member_count,
        coalesce(
            sum(basket.market_cap * today.current_price / basket.current_price)
                / sum(basket.market_cap) FILTER (today.coin_id IS NOT NULL),
            1
        ) AS growth_factor
    FROM ${snapshot_sequence} AS calendar
    LEFT JOIN ${ranked_caps} AS basket ON basket.snapshot_date = previous_date AND position <= 250
    LEFT JOIN market_history AS today
        ON today.coin_id = basket.coin_id AND today.snapshot_date = calendar.snapshot_date
    GROUP BY 1
)
SELECT *, 100 * product(growth_factor) OVER (ORDER BY snapshot_date) AS index_level FROM factors
