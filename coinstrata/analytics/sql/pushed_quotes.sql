-- Each usable pushed message once.
SELECT DISTINCT * FROM push_quotes
WHERE coin_id IS NOT NULL AND last_updated IS NOT NULL AND current_price > 0
