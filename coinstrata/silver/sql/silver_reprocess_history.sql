-- The newest valid row of each coin and day. Descending order puts nulls last.
SELECT * FROM ${valid_quotes}
QUALIFY row_number() OVER (
    PARTITION BY coin_id, snapshot_date
    ORDER BY
        extracted_at DESC, last_updated DESC, symbol DESC, name DESC, current_price DESC,
        market_cap DESC, market_cap_rank DESC, total_volume DESC, high_24h DESC, low_24h DESC,
        price_change_pct_24h DESC, price_change_pct_7d DESC, price_change_pct_30d DESC,
        circulating_supply DESC, total_supply DESC, max_supply DESC, ath DESC,
        ath_change_percentage DESC, atl DESC, atl_change_percentage DESC
) = 1
