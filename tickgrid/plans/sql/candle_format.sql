WITH t AS (
  SELECT symbol, moment AS ts, price, deal_id
  FROM ticks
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
  FROM b
  GROUP BY symbol, start
)
SELECT symbol, moment,
  symbol || ',' || strftime(moment, '%Y%m%d%H%M%S') || lpad((epoch_ms(moment) % 1000)::VARCHAR, 3, '0')
    || ',' || (CASE WHEN signbit(open) THEN '-' ELSE '' END) || round(abs(open)::VARCHAR::DECIMAL(38, 10), 1)::DECIMAL(38, 1)::VARCHAR
    || ',' || (CASE WHEN signbit(high) THEN '-' ELSE '' END) || round(abs(high)::VARCHAR::DECIMAL(38, 10), 1)::DECIMAL(38, 1)::VARCHAR
    || ',' || (CASE WHEN signbit(low) THEN '-' ELSE '' END) || round(abs(low)::VARCHAR::DECIMAL(38, 10), 1)::DECIMAL(38, 1)::VARCHAR
    || ',' || (CASE WHEN signbit(close) THEN '-' ELSE '' END) || round(abs(close)::VARCHAR::DECIMAL(38, 10), 1)::DECIMAL(38, 1)::VARCHAR
    AS line
FROM c
