WITH raw AS (
  SELECT spec_id,
    trim(COALESCE(width, '300000')) AS width,
    COALESCE(securities, '.*') AS securities,
    trim(COALESCE(date_from, '19000101')) AS date_from,
    trim(COALESCE(date_to, '20200101')) AS date_to,
    trim(COALESCE(time_from, '1000')) AS time_from,
    trim(COALESCE(time_to, '2300')) AS time_to
  FROM candle_specs
), spec AS (
  SELECT spec_id,
    TRY_CAST(width AS BIGINT) AS width_ms,
    regexp_replace(regexp_replace(securities, '^"', ''), '"$', '') AS pattern,
    try_strptime(date_from, '%Y%m%d') AS lo_d,
    try_strptime(date_to, '%Y%m%d') AS hi_d,
    TRY_CAST(substr(time_from, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time_from, 3, 2) AS INTEGER) AS lo_t,
    TRY_CAST(substr(time_to, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time_to, 3, 2) AS INTEGER) AS hi_t
  FROM raw
  WHERE regexp_full_match(width, '[0-9]+') AND TRY_CAST(width AS BIGINT) > 0
    AND regexp_full_match(date_from, '[0-9]{8}') AND regexp_full_match(date_to, '[0-9]{8}')
    AND regexp_full_match(time_from, '[0-9]{4}') AND regexp_full_match(time_to, '[0-9]{4}')
    AND substr(time_from, 3, 2)::INTEGER < 60 AND substr(time_to, 3, 2)::INTEGER < 60
    AND substr(time_from, 1, 2)::INTEGER * 60 + substr(time_from, 3, 2)::INTEGER <= 1440
    AND substr(time_to, 1, 2)::INTEGER * 60 + substr(time_to, 3, 2)::INTEGER <= 1440
), t AS (
  SELECT s.spec_id, s.width_ms, k.symbol, k.moment AS ts, k.price, k.deal_id
  FROM ticks k JOIN spec s
    ON k.moment >= s.lo_d AND k.moment < s.hi_d
   AND hour(k.moment) * 60 + minute(k.moment) >= s.lo_t
   AND hour(k.moment) * 60 + minute(k.moment) < s.hi_t
  WHERE k.price IS NOT NULL AND regexp_full_match(k.symbol, s.pattern)
), b AS (
  SELECT *,
    make_timestamp(epoch_us(date_trunc('day', ts))
      + ((epoch_ms(ts) - epoch_ms(date_trunc('day', ts))) // width_ms) * width_ms * 1000) AS start
  FROM t
)
SELECT spec_id, symbol, start AS moment,
  first(price ORDER BY ts, deal_id, price) AS open,
  max(price) AS high,
  min(price) AS low,
  first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
FROM b
GROUP BY spec_id, symbol, start
