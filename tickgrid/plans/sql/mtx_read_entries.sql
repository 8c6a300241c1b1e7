WITH d AS (
  SELECT file_path, line_no,
    regexp_extract(file_path, '(^|/)([^/]+)/data/[^/]+$', 2) AS mtx,
    regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)), '[ \t]+') AS f,
    trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS t
  FROM mtx_lines
  WHERE regexp_matches(file_path, '(^|/)[^/]+/data/[^/]+$')
), g AS (
  SELECT *, f[1] AS tag, f[2] AS r, f[3] AS c, f[4] AS v FROM d WHERE t <> '' AND len(f) >= 4
), ok AS (
  SELECT mtx, file_path, line_no, tag, TRY_CAST(r AS BIGINT) AS i, TRY_CAST(c AS BIGINT) AS j, TRY_CAST(v AS DOUBLE) AS value
  FROM g
  WHERE regexp_full_match(r, '[0-9]+') AND regexp_full_match(c, '[0-9]+')
    AND regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT tag, i, j, value FROM ok
WHERE mtx IN ('G', 'H') AND i IS NOT NULL AND j IS NOT NULL AND value IS NOT NULL AND NOT (value::VARCHAR ILIKE '%nan%') AND NOT isinf(value)
