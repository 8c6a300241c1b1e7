WITH t AS (
  SELECT symbol, moment AS ts, price, deal_id, arrived FROM ticks
  WHERE price IS NOT NULL
    AND hour(ts) * 60 + minute(ts) >= 600
    AND hour(ts) * 60 + minute(ts) < 1380
), b AS (
  SELECT *,
    make_timestamp(epoch_us(date_trunc('day', ts))
      + ((epoch_ms(ts) - epoch_ms(date_trunc('day', ts))) // 300000) * 300000 * 1000) AS start
  FROM t
), f AS (
  SELECT symbol, start AS moment,
    first(price ORDER BY ts, deal_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
  FROM b GROUP BY symbol, start
), o AS (
  SELECT symbol, start AS moment,
    first(price ORDER BY ts, deal_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
  FROM b WHERE arrived < start + INTERVAL 360 SECOND GROUP BY symbol, start
)
SELECT f.symbol, f.moment, f.open, f.high, f.low, f.close,
  o.open AS ontime_open, o.high AS ontime_high, o.low AS ontime_low, o.close AS ontime_close
FROM f LEFT JOIN o ON o.symbol = f.symbol AND o.moment = f.moment
WHERE o.symbol IS NULL
   OR f.open IS DISTINCT FROM o.open OR f.high IS DISTINCT FROM o.high
   OR f.low IS DISTINCT FROM o.low OR f.close IS DISTINCT FROM o.close
