-- Per day, how the keys of Bronze and of the history compare.
WITH raw AS (
    SELECT coin_id, snapshot_date, coalesce(max(extracted_at), TIMESTAMPTZ '-infinity') AS raw_at
    FROM ${valid_quotes}
    GROUP BY coin_id, snapshot_date
),
kept AS (
    SELECT coin_id, snapshot_date, coalesce(extracted_at, TIMESTAMPTZ '-infinity') AS kept_at
    FROM market_history
)
SELECT
    snapshot_date,
    count(*) - count(kept_at) AS pending_keys,
    count(*) - count(raw_at) AS history_only_keys,
    count(*) FILTER (raw_at > kept_at) AS outdated_keys,
    count(*) FILTER (raw_at <= kept_at) AS current_keys
FROM raw
FULL JOIN kept USING (coin_id, snapshot_date)
GROUP BY snapshot_date
