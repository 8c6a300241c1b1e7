SELECT deal_id, symbol, moment, price FROM ticks
WHERE moment >= TIMESTAMP '2019-12-01' AND moment < TIMESTAMP '2020-01-15'
