SELECT deal_id, symbol, moment, price,
  make_timestamp(epoch_us(date_trunc('day', moment))
    + ((epoch_ms(moment) - epoch_ms(date_trunc('day', moment))) // 420000) * 420000 * 1000) AS candle_start
FROM ticks
