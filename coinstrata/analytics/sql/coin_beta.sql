-- The regression of each coin's returns on bitcoin's.
WITH moves AS (SELECT * FROM ${log_returns}),
pairs AS (
    SELECT own.coin_id, own.log_return AS y, market.log_return AS x
    FROM moves AS own
    JOIN moves AS market USING (snapshot_date)
    WHERE market.coin_id = 'bitcoin' AND own.coin_id <> 'bitcoin'
)
SELECT
    coin_id,
    count(*) AS pair_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY coin_id
HAVING count(*) >= 20
