-- The moves between tiers from one snapshot to the next.
WITH calendar AS (SELECT * FROM ${snapshot_sequence}),
listed AS (
    SELECT coin_id, snapshot_number, rank_tier
    FROM ${tiered_history}
    JOIN calendar USING (snapshot_date)
)
SELECT
    snapshot_date,
    coalesce(eve.rank_tier, 'absent') AS from_tier,
    coalesce(today.rank_tier, 'absent') AS to_tier,
    count(*) AS coin_count
FROM listed AS today
FULL JOIN listed AS eve
    ON eve.coin_id = today.coin_id AND eve.snapshot_number + 1 = today.snapshot_number
JOIN calendar ON calendar.snapshot_number = coalesce(today.snapshot_number, eve.snapshot_number + 1)
WHERE previous_date IS NOT NULL
GROUP BY ALL
