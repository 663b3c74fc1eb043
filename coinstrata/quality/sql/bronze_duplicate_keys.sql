-- The coins and days with several valid rows.
SELECT
    coin_id,
    dt AS snapshot_date,
    count(*) AS row_count,
    count(DISTINCT quote) AS distinct_rows,
    count(DISTINCT extracted_at) AS run_count,
    min(current_price) AS min_price,
    max(current_price) AS max_price,
    first(current_price ORDER BY run_at NULLS FIRST, quoted_at NULLS FIRST, current_price)
        AS first_price,
    last(current_price ORDER BY run_at NULLS FIRST, quoted_at NULLS FIRST, current_price)
        AS last_price
FROM ${read_bronze} AS quote
WHERE coin_id IS NOT NULL AND current_price > 0 AND dt IS NOT NULL
GROUP BY coin_id, dt
HAVING count(*) > 1
