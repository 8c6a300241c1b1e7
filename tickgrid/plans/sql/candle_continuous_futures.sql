WITH t AS (
  SELECT substr(symbol, 1, 2) AS product, moment::DATE AS day, symbol, moment, deal_id, price
  FROM ticks
  WHERE price IS NOT NULL AND regexp_full_match(symbol, '[A-Z]{2}[FGHJKMNQUVXZ][0-9]')
), d AS (
  SELECT product, day, symbol, count(DISTINCT deal_id) AS deals,
    first(price ORDER BY moment, deal_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    first(price ORDER BY moment DESC, deal_id DESC, price DESC) AS close
  FROM t
  GROUP BY ALL
), f AS (
  SELECT product, day, lag(first(symbol ORDER BY deals DESC, symbol)) OVER (PARTITION BY product ORDER BY day) AS symbol
  FROM d
  GROUP BY product, day
)
SELECT product, day, symbol, open, high, low, close,
  coalesce(symbol <> lag(symbol) OVER (PARTITION BY product ORDER BY day), false) AS rolled
FROM d
JOIN f USING (product, day, symbol)
