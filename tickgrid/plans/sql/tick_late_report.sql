WITH e AS (
  SELECT *,
    make_timestamp(epoch_us(date_trunc('day', moment))
      + ((epoch_ms(moment) - epoch_ms(date_trunc('day', moment))) // 300000 + 1) * 300000 * 1000) AS candle_end
  FROM ticks
)
SELECT deal_id, symbol, moment, arrived, source_file,
  ((epoch_us(arrived) - epoch_us(candle_end)) // 1000)::BIGINT AS lateness_ms
FROM e
WHERE arrived > candle_end
