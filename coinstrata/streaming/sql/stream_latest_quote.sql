-- Each coin's newest pushed quote.
SELECT coin_id, message_id, last_updated, current_price, market_cap, total_volume
FROM ${pushed_quotes}
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY last_updated DESC, message_id DESC) = 1
