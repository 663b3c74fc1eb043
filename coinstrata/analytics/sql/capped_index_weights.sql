-- Cap weights limited to a tenth. The largest coin that fits under the limit, once all larger ones
-- are capped, sets the scale.
WITH scaled AS (
    SELECT *, (11 - position) / 10 / (total_cap - running_cap + market_cap) AS scale
    FROM ${ranked_caps}
)
SELECT
    snapshot_date,
    coin_id,
    market_cap / total_cap AS raw_weight,
    CASE WHEN coins <= 10 THEN 1 / coins ELSE least(
        0.1,
        market_cap * arg_min(scale, position) FILTER (market_cap * scale <= 0.1)
            OVER (PARTITION BY snapshot_date)
    ) END AS capped_weight
FROM scaled
