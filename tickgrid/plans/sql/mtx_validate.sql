SELECT c.mtx, c.tag, c.i, c.j, c.value,
  CASE
    WHEN s.mtx IS NULL THEN 'unknown_matrix'
    WHEN c.i < 0 OR c.i >= s.n_rows OR c.j < 0 OR c.j >= s.n_cols THEN 'index'
    WHEN (c.value::VARCHAR ILIKE '%nan%') THEN 'nan'
    ELSE 'tag'
  END AS reason
FROM mtx_cells c LEFT JOIN mtx_shapes s ON s.mtx = c.mtx
WHERE s.mtx IS NULL
   OR c.i < 0 OR c.i >= s.n_rows OR c.j < 0 OR c.j >= s.n_cols
   OR (c.value::VARCHAR ILIKE '%nan%')
   OR c.tag NOT IN ('A', 'B', 'C')
