-- The daily totals over each coin's newest Bronze quote.
WITH silver AS (SELECT * FROM ${silver_reprocess_history})
SELECT * EXCLUDE (top_gainer_symbol, top_gainer_pct_24h, top_loser_symbol, top_loser_pct_24h)
FROM ${daily_overview}
