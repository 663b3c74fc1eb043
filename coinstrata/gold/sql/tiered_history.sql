-- The history with each row's rank tier.
SELECT
    *,
    CASE
        WHEN market_cap_rank <= 10 THEN 'top10'
        WHEN market_cap_rank <= 50 THEN 'top50'
        WHEN market_cap_rank <= 250 THEN 'top250'
        WHEN market_cap_rank > 250 THEN 'rest'
        ELSE 'unranked'
    END AS rank_tier
FROM market_history
