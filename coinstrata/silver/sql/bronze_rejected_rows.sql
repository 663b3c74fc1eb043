-- The invalid Bronze rows with the first reason that applies.
SELECT
    * EXCLUDE (dt, run_at, quoted_at, file_name),
    CASE
        WHEN coin_id IS NULL THEN 'null_coin_id'
        WHEN current_price IS NULL THEN 'null_price'
        WHEN current_price <= 0 THEN 'non_positive_price'
        WHEN dt IS NULL THEN 'unreadable_date'
    END AS reason
FROM ${read_bronze}
WHERE reason IS NOT NULL
