-- Each pushed message once, with its date and status.
SELECT DISTINCT
    *,
    timezone('UTC', published_at)::DATE AS dt,
    CASE
        WHEN coin_id IS NULL THEN 'null_coin_id'
        WHEN coalesce(current_price, 0) <= 0 THEN 'bad_price'
        WHEN last_updated IS NULL THEN 'no_time'
        ELSE 'stored'
    END AS status
FROM push_quotes
