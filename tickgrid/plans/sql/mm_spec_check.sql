WITH d AS (
  SELECT m.spec_id, l.n_rows AS l_rows, l.n_cols AS l_cols, r.n_rows AS r_rows,
    COALESCE(m.tags, 'ABC') AS tags, trim(COALESCE(m.groups, '1')) AS groups,
    COALESCE(m.float_format, '%.3f') AS fmt
  FROM mm_specs m
  LEFT JOIN mtx_shapes l ON l.mtx = m.left_mtx
  LEFT JOIN mtx_shapes r ON r.mtx = m.right_mtx
), c AS (
  SELECT spec_id,
    CASE
      WHEN l_rows IS NULL OR r_rows IS NULL THEN 'matrix'
      WHEN l_cols <> r_rows THEN 'shape'
      WHEN NOT regexp_full_match(tags, '[A-Za-z]{3}') OR substr(tags, 1, 1) = substr(tags, 2, 1) THEN 'tags'
      WHEN NOT regexp_full_match(groups, '[0-9]+') OR TRY_CAST(groups AS BIGINT) IS NULL OR TRY_CAST(groups AS BIGINT) <= 0 THEN 'groups'
      WHEN NOT regexp_full_match(fmt, '([^%]|%%)*%[-#+ 0,(]*[0-9]*(\.[0-9]+)?[eEfgGaA]([^%]|%%)*') THEN 'format'
    END AS reason
  FROM d
)
SELECT spec_id, reason IS NULL AS ok, reason FROM c
