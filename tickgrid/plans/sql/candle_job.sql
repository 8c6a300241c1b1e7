WITH l AS (
  SELECT file_path, line_no, line,
    CASE WHEN line_no = 1
      THEN regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), '')
      ELSE regexp_replace(line, chr(13) || '$', '')
    END AS t
  FROM tick_lines
), files AS (
  SELECT DISTINCT file_path FROM tick_lines
), hp AS (
  SELECT file_path, string_split(t, ',') AS hf FROM l WHERE line_no = 1
), h AS (
  SELECT files.file_path, len(hf) AS n_fields,
    NULLIF(least(
      COALESCE(NULLIF(list_position(hf, '#SYMBOL'), 0), 1000000),
      COALESCE(NULLIF(list_position(hf, 'SYMBOL'), 0), 1000000)), 1000000) AS symbol_pos,
    NULLIF(list_position(hf, 'MOMENT'), 0) AS moment_pos,
    NULLIF(list_position(hf, 'ID_DEAL'), 0) AS deal_pos,
    NULLIF(list_position(hf, 'PRICE_DEAL'), 0) AS price_pos
  FROM files LEFT JOIN hp ON hp.file_path = files.file_path
), hk AS (
  SELECT *, COALESCE(symbol_pos IS NOT NULL AND moment_pos IS NOT NULL AND deal_pos IS NOT NULL
    AND price_pos IS NOT NULL, false) AS ok
  FROM h
), d AS (
  SELECT l.file_path, l.line_no, l.line, string_split(l.t, ',') AS f, hk.n_fields, hk.symbol_pos,
    hk.moment_pos, hk.deal_pos, hk.price_pos, hk.ok
  FROM l JOIN hk ON hk.file_path = l.file_path
  WHERE l.line_no > 1 AND NOT regexp_full_match(l.t, '\s*')
), x AS (
  SELECT *,
    CASE WHEN symbol_pos <= len(f) THEN f[symbol_pos] END AS sym,
    CASE WHEN moment_pos <= len(f) THEN f[moment_pos] END AS mom,
    CASE WHEN deal_pos <= len(f) THEN f[deal_pos] END AS deal,
    CASE WHEN price_pos <= len(f) THEN f[price_pos] END AS prc
  FROM d
), y AS (
  SELECT *,
    CASE WHEN regexp_full_match(mom, '[0-9]{17}') THEN try_strptime(mom, '%Y%m%d%H%M%S%g') END AS moment,
    CASE WHEN regexp_full_match(deal, '-?[0-9]+') THEN TRY_CAST(deal AS BIGINT) END AS deal_id,
    CASE WHEN regexp_full_match(prc, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(prc AS DOUBLE) END AS price
  FROM x
), z AS (
  SELECT *,
    CASE
      WHEN NOT ok THEN 'header'
      WHEN len(f) <> n_fields THEN 'field_count'
      WHEN COALESCE(sym, '') = '' THEN 'symbol'
      WHEN moment IS NULL THEN 'moment'
      WHEN deal_id IS NULL THEN 'deal_id'
      WHEN price IS NULL THEN 'price'
    END AS reason
  FROM y
), good AS (
  SELECT file_path, line_no, sym AS symbol, moment, price, deal_id FROM z WHERE reason IS NULL
)
, t AS (
  SELECT symbol, moment AS ts, price, deal_id FROM good
  WHERE true
    AND ts >= TIMESTAMP '2019-11-01'
    AND ts < TIMESTAMP '2020-03-01'
    AND hour(ts) * 60 + minute(ts) >= 600
    AND hour(ts) * 60 + minute(ts) < 1380
), b AS (
  SELECT *,
    make_timestamp(epoch_us(date_trunc('day', ts))
      + ((epoch_ms(ts) - epoch_ms(date_trunc('day', ts))) // 300000) * 300000 * 1000) AS start
  FROM t
)
SELECT symbol, start AS moment,
  first(price ORDER BY ts, deal_id, price) AS open,
  max(price) AS high,
  min(price) AS low,
  first(price ORDER BY ts DESC, deal_id DESC, price DESC) AS close
FROM b
GROUP BY symbol, start
