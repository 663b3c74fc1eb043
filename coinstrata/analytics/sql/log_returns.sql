-- Each coin's log return over the previous calendar day.
SELECT today.coin_id, today.snapshot_date, ln(today.current_price / eve.current_price) AS log_return
FROM market_history AS today
JOIN market_history AS eve
    ON eve.coin_id = today.coin_id AND eve.snapshot_date = today.snapshot_date - 1
