-- Prices far from the median of the coin's prices within three days.
SELECT
    own.coin_id,
    own.snapshot_date,
    own.current_price,
    median(near.current_price) AS median_price,
    own.current_price / median_price AS price_ratio,
    count(*) AS neighbour_count
FROM market_history AS own
JOIN market_history AS near
    ON near.coin_id = own.coin_id AND abs(near.snapshot_date - own.snapshot_date) BETWEEN 1 AND 3
GROUP BY 1, 2, 3
HAVING neighbour_count >= 3 AND (price_ratio > 4 OR price_ratio < 0.25)
