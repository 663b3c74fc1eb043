-- Per fetch date, the responses and the Bronze rows that they give.
WITH judged AS (
    SELECT
        timezone('UTC', fetched_at)::DATE AS dt,
        count(*) FILTER (verdict = 'ok') AS accepted_responses,
        count(*) FILTER (verdict <> 'ok') AS refused_responses
    FROM api_responses
    JOIN ${response_validation} USING (response_id)
    GROUP BY dt
)
SELECT
    judged.*,
    count(extracted_at) AS bronze_rows,
    count(coin_id) FILTER (current_price > 0) AS valid_rows,
    count(DISTINCT coin_id) AS coin_count
FROM judged
LEFT JOIN ${ingest_market_snapshots} USING (dt)
GROUP BY ALL
