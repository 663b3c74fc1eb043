-- The daily overview once Bronze has been loaded into the history.
WITH silver AS (SELECT * FROM ${silver_incremental_load})
SELECT * FROM ${daily_overview}
