-- What each Bronze partition holds, however many files it is spread over.
SELECT
    dt,
    count(*) AS row_count,
    count(DISTINCT extracted_at) AS run_count,
    count(DISTINCT coin_id) AS coin_count
FROM ${read_bronze}
GROUP BY dt
