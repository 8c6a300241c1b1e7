WITH s AS (
  SELECT c.i, c.j, max(c.value) AS value
  FROM mtx_cells c JOIN mtx_shapes sh ON sh.mtx = c.mtx
  WHERE c.mtx = 'S' AND NOT (c.value::VARCHAR ILIKE '%nan%')
    AND c.i >= 0 AND c.i < sh.n_rows AND c.j >= 0 AND c.j < sh.n_cols
  GROUP BY c.i, c.j
),
s2 AS (
  SELECT l.i, r.j, sum(l.value * r.value) AS value FROM s l JOIN s r ON l.j = r.i GROUP BY l.i, r.j
),
s4 AS (
  SELECT l.i, r.j, sum(l.value * r.value) AS value FROM s2 l JOIN s2 r ON l.j = r.i GROUP BY l.i, r.j
),
s8 AS (
  SELECT l.i, r.j, sum(l.value * r.value) AS value FROM s4 l JOIN s4 r ON l.j = r.i GROUP BY l.i, r.j
)
SELECT i, j, value FROM s8 WHERE abs(value) > 1e-9
