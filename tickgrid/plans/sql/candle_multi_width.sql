WITH t AS (
  SELECT symbol, moment AS ts, price, deal_id
  FROM ticks
  WHERE price IS NOT NULL
    AND hour(ts) * 60 + minute(ts) >= 600
    AND hour(ts) * 60 + minute(ts) < 1080
), w AS (
  SELECT * FROM (VALUES (60000), (300000), (900000), (3600000), (86400000)) AS v(width_ms)
), b AS (
  SELECT t.*, w.width_ms,
    make_timestamp(epoch_us(date_trunc('day', ts))
      + ((epoch_ms(ts) - epoch_ms(date_trunc('day', ts))) // w.width_ms) * w.width_ms * 1000) AS start
  FROM t, w
)
SELECT width_ms::BIGINT AS width_ms, symbol, start AS moment,
  first(price ORDER BY ts, deal_id, price) AS open,
  max(price) AS high,
  min(price) AS low,
  first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
FROM b
GROUP BY width_ms, symbol, start
