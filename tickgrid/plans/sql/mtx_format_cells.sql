WITH w AS (
  SELECT c.i, c.j, max(c.value) AS value
  FROM mtx_cells c JOIN mtx_shapes s ON s.mtx = c.mtx
  WHERE c.mtx = 'W' AND NOT (c.value::VARCHAR ILIKE '%nan%')
    AND c.i >= 0 AND c.i < s.n_rows AND c.j >= 0 AND c.j < s.n_cols
  GROUP BY c.i, c.j
)
SELECT i, j,
  'C' || chr(9) || i::VARCHAR || chr(9) || j::VARCHAR || chr(9)
    || (CASE WHEN signbit(value) THEN '-' ELSE '' END)
    || round(abs(value / 16)::VARCHAR::DECIMAL(38, 12), 3)::DECIMAL(38, 3)::VARCHAR AS line
FROM w
