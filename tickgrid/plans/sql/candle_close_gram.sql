WITH t AS (
  SELECT symbol, moment AS ts, price, deal_id FROM ticks
  WHERE price IS NOT NULL
    AND hour(ts) * 60 + minute(ts) >= 600
    AND hour(ts) * 60 + minute(ts) < 1080
), b AS (
  SELECT *,
    make_timestamp(epoch_us(date_trunc('day', ts))
      + ((epoch_ms(ts) - epoch_ms(date_trunc('day', ts))) // 3600000) * 3600000 * 1000) AS start
  FROM t
), c AS (
  SELECT symbol, start AS moment,
    first(price ORDER BY ts, deal_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
  FROM b GROUP BY symbol, start
), m AS (
  SELECT (dense_rank() OVER (ORDER BY symbol::BLOB) - 1)::BIGINT AS i,
    (dense_rank() OVER (ORDER BY moment) - 1)::BIGINT AS j,
    close AS value
  FROM c
)
SELECT a.i, b.i AS j, sum(a.value * b.value) AS value
FROM m a JOIN m b ON a.j = b.j
GROUP BY a.i, b.i
HAVING abs(sum(a.value * b.value)) > 1e-9
