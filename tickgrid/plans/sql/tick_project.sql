SELECT symbol, moment AS ts, price, deal_id FROM ticks
