WITH x AS (
  SELECT i AS r, j, max(value) AS v
  FROM mtx_cells
  JOIN mtx_shapes USING (mtx)
  WHERE mtx = 'X' AND i >= 0 AND i < n_rows AND j >= 0 AND j < n_cols AND value::VARCHAR <> 'nan'
  GROUP BY i, j
), s AS (
  SELECT j, sum(v * v) AS square FROM x GROUP BY j HAVING sum(v * v) > 0
), d AS (
  SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS dot
  FROM x a JOIN x b ON a.r = b.r AND a.j <> b.j
  GROUP BY a.j, b.j
), c AS (
  SELECT d.i, d.j, round(dot / sqrt(p.square * q.square), 9) AS cosine
  FROM d JOIN s p ON p.j = d.i JOIN s q ON q.j = d.j
), o AS (
  SELECT i, row_number() OVER (PARTITION BY i ORDER BY cosine DESC, j)::INT AS rank, j, cosine
  FROM c
  WHERE cosine > 0
)
SELECT * FROM o WHERE rank <= 10
