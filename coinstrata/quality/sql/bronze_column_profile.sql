-- Nulls, distinct values, range and length of each Bronze column.
WITH cells AS (
    SELECT
        *,
        column_name IN ('coin_id', 'symbol', 'name', 'last_updated', 'extracted_at', 'snapshot_date')
            AS is_text,
        CASE WHEN NOT is_text THEN content::DOUBLE END AS number,
        CASE WHEN is_text THEN length(content) END AS letters
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_markets)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(is_text) - count(content) AS null_count,
    count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE content END) AS distinct_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    min(letters) AS min_length,
    max(letters) AS max_length
FROM (DESCRIBE bronze_markets) LEFT JOIN cells USING (column_name)
GROUP BY column_name
