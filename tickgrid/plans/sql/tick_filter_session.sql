SELECT deal_id, symbol, moment, price FROM ticks
WHERE hour(moment) * 60 + minute(moment) >= 630 AND hour(moment) * 60 + minute(moment) < 855
