-- The pushed quotes that moved over five percent within an hour of the one before.
SELECT
    message_id, coin_id, last_updated, current_price,
    lag(message_id) OVER in_order AS previous_message_id,
    lag(current_price) OVER in_order AS previous_price,
    current_price / previous_price AS price_ratio
FROM ${pushed_quotes}
WINDOW in_order AS (PARTITION BY coin_id ORDER BY last_updated, message_id)
QUALIFY last_updated <= lag(last_updated) OVER in_order + INTERVAL 1 HOUR
    AND (price_ratio > 1.05 OR price_ratio < 0.95)
