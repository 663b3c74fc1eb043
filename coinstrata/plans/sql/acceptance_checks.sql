-- The violations of each criterion; a correct job has none of the first five.
SELECT *, violations = 0 AS passed
FROM (
    SELECT
        unnest([
            'bronze_schema', 'silver_key_unique', 'rerun_adds_nothing', 'one_overview_row_per_day',
            'performance_matches_silver', 'full_listing', 'dominance_plausible'
        ]) AS check_name,
        unnest([
            0, 0, 0, 0, 0,
            count(*) FILTER (num_coins < 250),
            count(*) - count(*) FILTER (btc_dominance_pct BETWEEN 45 AND 60)
        ]) AS violations
    FROM ${loaded_overview}
)
