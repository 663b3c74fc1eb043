-- Each history row and rule that it breaks.
SELECT coin_id, snapshot_date, rule_name
FROM (
    SELECT
        coin_id,
        snapshot_date,
        high_24h < low_24h AS range_swapped,
        low_24h <= high_24h AND (current_price < low_24h OR current_price > high_24h)
            AS price_outside_range,
        current_price > ath OR current_price < atl AS price_outside_records,
        circulating_supply > total_supply AS supply_above_total,
        circulating_supply > max_supply AS supply_above_max,
        market_cap > 0 AND abs(current_price * circulating_supply - market_cap) > market_cap / 20
            AS cap_mismatch
    FROM market_history
)
UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (coin_id, snapshot_date))))
WHERE broken
