-- Each coin's pushed quotes, split at silences of more than 30 minutes.
WITH marked AS (
    SELECT *, last_updated > lag(last_updated) OVER in_order + INTERVAL 30 MINUTES AS after_silence
    FROM ${pushed_quotes}
    WINDOW in_order AS (PARTITION BY coin_id ORDER BY last_updated)
)
SELECT
    coin_id,
    min(last_updated) AS session_start,
    max(last_updated) AS last_quote_at,
    count(*) AS quote_count,
    min(current_price) AS low_price,
    max(current_price) AS high_price
FROM (
    SELECT
        *,
        count(*) FILTER (after_silence) OVER (PARTITION BY coin_id ORDER BY last_updated) AS silences
    FROM marked
)
GROUP BY coin_id, silences
