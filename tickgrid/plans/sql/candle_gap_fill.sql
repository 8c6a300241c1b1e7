WITH t AS (
  SELECT symbol, moment AS ts, price, deal_id, time_bucket(INTERVAL 5 MINUTE, moment) AS start
  FROM ticks
  WHERE price IS NOT NULL AND hour(moment) BETWEEN 10 AND 17
), c AS (
  SELECT symbol, start,
    first(price ORDER BY ts, deal_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
  FROM t
  GROUP BY symbol, start
), grid AS (
  SELECT symbol, unnest(generate_series(min(start), start::DATE + INTERVAL 1075 MINUTE, INTERVAL 5 MINUTE)) AS start
  FROM c
  GROUP BY symbol, start::DATE
)
SELECT g.symbol, g.start AS moment,
  CASE WHEN c.start = g.start THEN open ELSE close END AS open,
  CASE WHEN c.start = g.start THEN high ELSE close END AS high,
  CASE WHEN c.start = g.start THEN low ELSE close END AS low,
  close,
  c.start <> g.start AS filled
FROM grid g
ASOF JOIN c ON c.symbol = g.symbol AND c.start <= g.start
