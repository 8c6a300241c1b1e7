WITH t AS (
  SELECT DISTINCT substr(symbol, 1, 2) AS product, moment::DATE AS day, symbol, moment, deal_id, price
  FROM ticks
  WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', 'inf', '-inf')
    AND regexp_full_match(symbol, '[A-Z]{2}[FGHJKMNQUVXZ][0-9]')
), d AS (
  SELECT product, day, symbol, count(DISTINCT deal_id) AS deals
  FROM t
  GROUP BY ALL
), f AS (
  SELECT product, day, lag(first(symbol ORDER BY deals DESC, symbol)) OVER (PARTITION BY product ORDER BY day) AS front
  FROM d
  GROUP BY product, day
), o AS (
  SELECT product, day, symbol = front AS of_front, symbol, moment, deal_id, price, front,
    last(CASE WHEN symbol = front THEN price END IGNORE NULLS) OVER (
      PARTITION BY product, day ORDER BY moment, deal_id, symbol = front, price
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS front_price
  FROM t
  JOIN f USING (product, day)
  WHERE front IS NOT NULL
)
SELECT symbol, moment, deal_id, price, front, front_price, price - front_price AS basis
FROM o
WHERE NOT of_front
