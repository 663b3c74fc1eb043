-- The 250 largest coins of each run.
SELECT
    extracted_at,
    row_number() OVER (PARTITION BY extracted_at ORDER BY cap DESC NULLS LAST, coin_id) AS position,
    coin_id,
    cap AS market_cap
FROM (
    SELECT extracted_at, coin_id, max(market_cap) AS cap
    FROM bronze_markets
    WHERE coin_id IS NOT NULL
    GROUP BY extracted_at, coin_id
)
QUALIFY position <= 250
