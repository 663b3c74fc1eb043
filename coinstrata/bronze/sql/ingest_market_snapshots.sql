-- The Bronze rows of all accepted responses.
WITH records AS (
    SELECT
        timezone('UTC', fetched_at) AS fetched,
        map(list(field), list(content)) AS texts,
        map(list(field), list(CASE WHEN isfinite(number) THEN number END)) AS numbers
    FROM ${listing_values}
    WHERE response_id IN (SELECT response_id FROM ${response_validation} WHERE verdict = 'ok')
    GROUP BY response_id, fetched_at, place
)
SELECT
    texts['id'] AS coin_id,
    upper(replace(texts['symbol'], 'ß', 'ss')) AS symbol,
    texts['name'] AS name,
    numbers['current_price'] AS current_price,
    round_even(numbers['market_cap'], 0)::BIGINT AS market_cap,
    round_even(numbers['market_cap_rank'], 0)::BIGINT AS market_cap_rank,
    round_even(numbers['total_volume'], 0)::BIGINT AS total_volume,
    numbers['high_24h'] AS high_24h,
    numbers['low_24h'] AS low_24h,
    numbers['price_change_percentage_24h_in_currency'] AS price_change_pct_24h,
    numbers['price_change_percentage_7d_in_currency'] AS price_change_pct_7d,
    numbers['price_change_percentage_30d_in_currency'] AS price_change_pct_30d,
    numbers['circulating_supply'] AS circulating_supply,
    numbers['total_supply'] AS total_supply,
    numbers['max_supply'] AS max_supply,
    numbers['ath'] AS ath,
    numbers['ath_change_percentage'] AS ath_change_percentage,
    numbers['atl'] AS atl,
    numbers['atl_change_percentage'] AS atl_change_percentage,
    texts['last_updated'] AS last_updated,
    replace(strftime(fetched, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS extracted_at,
    strftime(fetched, '%Y-%m-%d') AS snapshot_date,
    fetched::DATE AS dt
FROM records
