SELECT deal_id, symbol, moment, price FROM ticks
WHERE regexp_full_match(symbol, '[A-Z]{2}[HMUZ]0')
