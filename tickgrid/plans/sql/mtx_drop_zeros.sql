SELECT i, j, value - 1.25 AS value
FROM mtx_cells
WHERE mtx = 'X' AND NOT (value::VARCHAR ILIKE '%nan%') AND abs(value - 1.25) > 1e-9
