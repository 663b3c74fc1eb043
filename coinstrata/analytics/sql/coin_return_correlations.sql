-- The correlations between the returns of the latest listing's coins.
WITH moves AS (
    SELECT * FROM ${log_returns}
    WHERE coin_id IN (
        SELECT coin_id FROM ${ranked_caps}
        WHERE position <= 250 AND snapshot_date = (SELECT max(snapshot_date) FROM market_history)
    )
)
SELECT
    a.coin_id AS coin_a,
    b.coin_id AS coin_b,
    count(*) AS day_count,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN corr(a.log_return, b.log_return) END AS correlation
FROM moves AS a
JOIN moves AS b ON a.snapshot_date = b.snapshot_date AND a.coin_id < b.coin_id
GROUP BY 1, 2
HAVING count(*) >= 20
