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
),
sz AS (
  SELECT file_path, line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM mtx_lines
  WHERE regexp_matches(file_path, '(^|/)[^/]+/size$')
), f AS (
  SELECT file_path, arg_min(t, line_no) AS t FROM sz WHERE t <> '' GROUP BY file_path
),
shapes AS (
  SELECT regexp_extract(file_path, '(^|/)([^/]+)/size$', 2) AS mtx,
  TRY_CAST(regexp_split_to_array(t, '\s+')[1] AS BIGINT) AS n_rows,
  TRY_CAST(regexp_split_to_array(t, '\s+')[2] AS BIGINT) AS n_cols
FROM f
), good AS (
  SELECT ok.tag, ok.i, ok.j, ok.value, sh.n_rows, sh.n_cols
  FROM ok JOIN shapes sh ON sh.mtx = CASE ok.tag WHEN 'A' THEN 'G' WHEN 'B' THEN 'H' END
  WHERE ok.mtx IN ('G', 'H') AND ok.i IS NOT NULL AND ok.j IS NOT NULL AND ok.value IS NOT NULL
    AND NOT (ok.value::VARCHAR ILIKE '%nan%') AND NOT isinf(ok.value)
    AND ok.i < sh.n_rows AND ok.j < sh.n_cols
), a AS (
  SELECT i, j, max(value) AS value FROM good WHERE tag = 'A' GROUP BY i, j
), b AS (
  SELECT i, j, max(value) AS value FROM good WHERE tag = 'B' GROUP BY i, j
)
SELECT a.i, b.j, sum(a.value * b.value) AS value
FROM a JOIN b ON a.j = b.i
GROUP BY a.i, b.j
HAVING abs(sum(a.value * b.value)) > 1e-9
