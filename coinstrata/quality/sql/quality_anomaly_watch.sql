-- Each day's rows and bad prices against those of the day reported before.
WITH daily AS (
    SELECT
        dt AS snapshot_date,
        count(*) AS rows_loaded,
        rows_loaded - count(*) FILTER (current_price > 0) AS null_price_count
    FROM ${read_bronze}
    WHERE dt IS NOT NULL
    GROUP BY dt
)
SELECT
    *,
    lag(snapshot_date) OVER by_date AS previous_date,
    lag(rows_loaded) OVER by_date AS previous_rows,
    lag(null_price_count) OVER by_date AS previous_null_prices,
    coalesce(rows_loaded < previous_rows / 2, false) AS rows_fell,
    coalesce(
        null_price_count > 2 * previous_null_prices AND null_price_count >= rows_loaded / 20, false
    ) AS null_prices_rose
FROM daily
WINDOW by_date AS (ORDER BY snapshot_date)
