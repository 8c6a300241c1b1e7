SELECT mtx, i, j, max(value) AS value
FROM mtx_cells
WHERE NOT (value::VARCHAR ILIKE '%nan%')
GROUP BY mtx, i, j
