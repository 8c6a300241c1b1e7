SELECT CASE WHEN tag = 'A' THEN 'left' ELSE 'right' END AS side, i, j, value
FROM mtx_cells
WHERE mtx IN ('X', 'W') AND tag IN ('A', 'B')
