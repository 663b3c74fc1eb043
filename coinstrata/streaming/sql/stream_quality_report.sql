-- The quality of each snapshot_date text.
SELECT
    snapshot_date AS snapshot_text,
    dt AS snapshot_date,
    count(*) AS rows_loaded,
    rows_loaded - count(*) FILTER (current_price > 0) AS null_price_count,
    rows_loaded - count(DISTINCT coin_id) AS duplicates_detected,
    min(current_price) AS min_price,
    max(current_price) AS max_price
FROM ${read_bronze}
GROUP BY 1, 2
