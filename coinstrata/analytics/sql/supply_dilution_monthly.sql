-- Monthly supply growth and dilution, taken on each month's last row.
SELECT
    coin_id,
    month_start,
    first_value(circulating_supply) OVER in_month AS opening_supply,
    circulating_supply AS closing_supply,
    closing_supply / opening_supply AS supply_growth_factor,
    100 * closing_supply / supply_limit AS circulating_pct,
    current_price * supply_limit AS fully_diluted_value
FROM (
    SELECT
        *,
        date_trunc('month', snapshot_date)::DATE AS month_start,
        CASE WHEN max_supply > 0 THEN max_supply WHEN total_supply > 0 THEN total_supply END
            AS supply_limit
    FROM market_history
    WHERE circulating_supply > 0
)
WINDOW in_month AS (PARTITION BY coin_id, month_start ORDER BY snapshot_date)
QUALIFY lead(snapshot_date) OVER in_month IS NULL
