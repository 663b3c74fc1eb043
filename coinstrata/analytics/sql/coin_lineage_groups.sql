-- The ids that can reach each other through shared labels.
WITH RECURSIVE labelled AS (
    SELECT DISTINCT coin_id, lower(trim(symbol, ' ')) AS ticker, lower(trim(name, ' ')) AS title
    FROM market_history
    WHERE ticker <> '' AND title <> ''
),
coins AS (SELECT coin_id AS relative, min(snapshot_date) AS listed_on FROM market_history GROUP BY 1),
reach (coin_id, relative) AS (
    SELECT relative, relative FROM coins
    UNION
    SELECT reach.coin_id, other.coin_id
    FROM reach
    JOIN labelled AS own ON own.coin_id = reach.relative
    JOIN labelled AS other USING (ticker, title)
)
SELECT
    coin_id,
    first(relative ORDER BY listed_on, relative) AS lineage_id,
    min(listed_on) AS first_date,
    count(*) AS lineage_size
FROM reach
JOIN coins USING (relative)
GROUP BY coin_id
