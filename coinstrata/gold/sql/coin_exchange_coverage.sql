-- The exchanges that trade each coin per day.
WITH coverage AS (
    SELECT
        dt AS snapshot_date,
        coin_id,
        count(DISTINCT exchange_id) AS exchange_count,
        count(DISTINCT exchange_id) FILTER (trust_score >= 7) AS trusted_count
    FROM (SELECT *, unnest(coin_ids) AS coin_id FROM ${read_exchanges} WHERE is_valid)
    WHERE coin_id IS NOT NULL
    GROUP BY dt, coin_id
)
SELECT coverage.*, current_price IS NOT NULL AS in_history, market_cap
FROM coverage
LEFT JOIN market_history USING (snapshot_date, coin_id)
