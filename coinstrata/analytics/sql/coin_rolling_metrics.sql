-- Moving averages and annualised volatility over calendar days.
SELECT
    coin_id,
    snapshot_date,
    avg(current_price) OVER last_7 AS avg_price_7d,
    avg(current_price) OVER last_30 AS avg_price_30d,
    log_return,
    count(log_return) OVER last_30 AS return_count_30d,
    stddev_samp(log_return) OVER last_30 * sqrt(365) AS volatility_30d
FROM market_history
LEFT JOIN ${log_returns} USING (coin_id, snapshot_date)
WINDOW
    last_7 AS (PARTITION BY coin_id ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (PARTITION BY coin_id ORDER BY snapshot_date RANGE INTERVAL 29 DAYS PRECEDING)
