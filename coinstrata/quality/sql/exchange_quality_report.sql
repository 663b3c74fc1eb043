-- The quality of each exchange snapshot.
SELECT
    snapshot_date AS snapshot_text,
    dt AS snapshot_date,
    count(*) AS rows_loaded,
    rows_loaded - count(*) FILTER (trade_volume_24h_btc > 0) AS null_volume_count,
    rows_loaded - count(*) FILTER (list_count(coin_ids) > 0) AS no_coins_count,
    rows_loaded - count(DISTINCT exchange_id) AS duplicates_detected,
    min(trade_volume_24h_btc) AS min_volume,
    max(trade_volume_24h_btc) AS max_volume
FROM ${read_exchanges}
GROUP BY 1, 2
