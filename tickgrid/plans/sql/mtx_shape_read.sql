WITH s AS (
  SELECT file_path, line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM mtx_lines
  WHERE regexp_matches(file_path, '(^|/)[^/]+/size$')
), f AS (
  SELECT file_path, arg_min(t, line_no) AS t FROM s WHERE t <> '' GROUP BY file_path
)
SELECT regexp_extract(file_path, '(^|/)([^/]+)/size$', 2) AS mtx,
  TRY_CAST(regexp_split_to_array(t, '\s+')[1] AS BIGINT) AS n_rows,
  TRY_CAST(regexp_split_to_array(t, '\s+')[2] AS BIGINT) AS n_cols
FROM f
