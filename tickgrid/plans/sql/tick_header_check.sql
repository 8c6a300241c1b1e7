WITH files AS (
  SELECT DISTINCT file_path FROM tick_lines
), h AS (
  SELECT file_path,
    string_split(regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), ''), ',') AS f
  FROM tick_lines WHERE line_no = 1
), p AS (
  SELECT file_path, len(f)::INTEGER AS n_fields,
    NULLIF(least(
      COALESCE(NULLIF(list_position(f, '#SYMBOL'), 0), 1000000),
      COALESCE(NULLIF(list_position(f, 'SYMBOL'), 0), 1000000)), 1000000)::INTEGER AS symbol_pos,
    NULLIF(list_position(f, 'MOMENT'), 0)::INTEGER AS moment_pos,
    NULLIF(list_position(f, 'ID_DEAL'), 0)::INTEGER AS deal_pos,
    NULLIF(list_position(f, 'PRICE_DEAL'), 0)::INTEGER AS price_pos
  FROM h
)
SELECT files.file_path, n_fields, symbol_pos, moment_pos, deal_pos, price_pos,
  COALESCE(symbol_pos IS NOT NULL AND moment_pos IS NOT NULL AND deal_pos IS NOT NULL AND price_pos IS NOT NULL, false) AS ok
FROM files LEFT JOIN p ON p.file_path = files.file_path
