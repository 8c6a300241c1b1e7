WITH t AS (
  SELECT symbol, moment AS ts, price, deal_id,
    unnest(generate_series(
      time_bucket(INTERVAL 5 MINUTE, moment) - INTERVAL 55 MINUTE, time_bucket(INTERVAL 5 MINUTE, moment), INTERVAL 5 MINUTE
    )) AS start
  FROM ticks
  WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', 'inf', '-inf')
)
SELECT symbol, start AS moment,
  first(price ORDER BY ts, deal_id, price) AS open,
  max(price) AS high,
  min(price) AS low,
  first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
FROM t
WHERE start >= ts::DATE + INTERVAL 10 HOUR AND start <= ts::DATE + INTERVAL 22 HOUR
GROUP BY symbol, start
