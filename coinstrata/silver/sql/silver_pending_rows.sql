-- Bronze's newest row of every key that the history lacks.
SELECT * FROM ${silver_reprocess_history} ANTI JOIN market_history USING (coin_id, snapshot_date)
