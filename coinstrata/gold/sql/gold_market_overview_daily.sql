-- The daily overview of the history.
WITH silver AS (SELECT * FROM market_history)
SELECT * FROM ${daily_overview}
