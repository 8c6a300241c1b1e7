WITH t AS (
  SELECT symbol, moment, deal_id, price,
    coalesce(epoch_us(moment) - epoch_us(lag(moment) OVER (PARTITION BY symbol ORDER BY moment)) >= 300000000, true) AS fresh
  FROM ticks
  WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', 'inf', '-inf')
), b AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY symbol ORDER BY moment) AS burst
  FROM t
)
SELECT symbol, min(moment) AS started, max(moment) AS ended, count(DISTINCT deal_id) AS n_deals,
  first(price ORDER BY moment, deal_id, price) AS open,
  max(price) AS high,
  min(price) AS low,
  first(price ORDER BY moment DESC, deal_id DESC, price DESC) AS close
FROM b
GROUP BY symbol, burst
