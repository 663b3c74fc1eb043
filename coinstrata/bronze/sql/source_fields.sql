-- The fields that a listing must carry, with the kind of value in each.
SELECT unnest(['id', 'symbol', 'name', 'last_updated']) AS field, 'text' AS kind
UNION ALL
SELECT unnest(['market_cap', 'market_cap_rank', 'total_volume']), 'integer'
UNION ALL
SELECT unnest([
    'current_price', 'high_24h', 'low_24h', 'price_change_percentage_24h_in_currency',
    'price_change_percentage_7d_in_currency', 'price_change_percentage_30d_in_currency',
    'circulating_supply', 'total_supply', 'max_supply', 'ath', 'ath_change_percentage', 'atl',
    'atl_change_percentage'
]), 'float'
