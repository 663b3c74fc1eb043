-- Each day's pushed messages, with the repeated, unusable and late ones.
WITH copies AS (SELECT message_id, count(*) - 1 AS repeats FROM push_quotes GROUP BY message_id),
delayed AS (
    SELECT *, (epoch_us(published_at) - epoch_us(last_updated)) / 1e6 AS delay
    FROM ${stream_push_ingest} JOIN copies USING (message_id)
)
SELECT
    dt,
    count(*) AS messages,
    sum(repeats)::BIGINT AS redeliveries,
    count(*) FILTER (status <> 'stored') AS unusable_messages,
    count(*) FILTER (status = 'stored' AND delay > 3600) AS late_quotes,
    max(delay) FILTER (status = 'stored') AS max_delay_seconds
FROM delayed
GROUP BY dt
