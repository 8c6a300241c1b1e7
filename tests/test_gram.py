"""Products of columns against NumPy."""

import numpy as np
import pytest

from tickgrid.operators import gram as G
from tickgrid.operators import matrix as M


@pytest.mark.parametrize("part_cells", [M.BROADCAST_MAX_CELLS, 40])
def test_every_task_sums_its_own_columns(spark, monkeypatch, part_cells):
    draw = np.random.default_rng(11)
    x = np.where(draw.random((70, 45)) < 0.15, draw.integers(-9, 9, (70, 45)) / 8 + 0.1, 0.0)
    x[:, 3], x[5], x[:, 8] = 1.0, 2.5, 0.0  # a full column, a full row and an empty column
    cells = [(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    m = M.Matrix(spark.createDataFrame(cells, M.CELL_SCHEMA), *x.shape)
    for name in ("TASK_CELLS", "PACK_CELLS", "STEP_TERMS"):
        monkeypatch.setattr(G, name, 30)
    monkeypatch.setattr(G.column_products, "__defaults__", (part_cells,))
    product = G.gram(m)
    rows = product.cells.collect()
    got = np.zeros((45, 45))
    for r in rows:
        got[r.i, r.j] = r.value
    want = x.T @ x
    assert np.allclose(got, want, atol=1e-9) and len(rows) == np.count_nonzero(np.abs(want) > 1e-9)
    assert product.shape == (45, 45)


def test_no_partial_sums_are_shuffled(spark, tmp_path):
    from tickgrid.plans.matrix_reports import mtx_gram, mtx_similar_columns

    cells = [("X", "A", i, j, 1.0 + j) for i in range(6) for j in range(4) if (i + j) % 3]
    spark.createDataFrame(cells, "mtx string, tag string, i long, j long, value double").write.parquet(f"{tmp_path}/mtx_cells.parquet")
    spark.createDataFrame([("X", 6, 4)], "mtx string, n_rows long, n_cols long").write.parquet(f"{tmp_path}/mtx_shapes.parquet")
    for query in (mtx_gram, mtx_similar_columns):
        plan = query(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in plan and "Join" not in plan and "Window" not in plan


def test_an_empty_matrix_has_no_products(spark):
    assert G.gram(M.empty(spark, 4, 3)).cells.count() == 0
