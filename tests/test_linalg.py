"""Iterative solvers against NumPy on a small matrix built by the test."""

import numpy as np

from tickgrid.operators import linalg as L
from tickgrid.operators import matrix as M
from tickgrid.plans.matrix_reports import mtx_least_squares_report


def _m(spark, a):
    cells = [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    return M.Matrix(spark.createDataFrame(cells, M.CELL_SCHEMA), a.shape[0], a.shape[1])


def _x(seed=3):
    rng = np.random.default_rng(seed)
    x = np.where(rng.random((40, 25)) < 0.3, rng.integers(-4, 5, (40, 25)) / 4, 0.0)
    x[:, 0] += 3.0
    return x


def test_top_eigenpair_of_the_gram_matrix(spark):
    x = _x()
    s, u = np.linalg.eigh(x.T @ x)
    want = u[:, -1] if u[:, -1].sum() > 0 else -u[:, -1]
    res = L.top_eigenpair(_m(spark, x))
    got = np.zeros(x.shape[1])
    for r in res.vector.collect():
        got[r.j] = r.v
    assert abs(res.value - s[-1]) <= 1e-9 * s[-1]
    assert np.max(np.abs(got - want)) <= 1e-6 * np.max(np.abs(want))


def test_ridge_weights_match_the_normal_equations(spark):
    x = _x(4)
    y = np.zeros((40, 1))
    y[::3, 0] = np.arange(14) / 7.0
    want = np.linalg.solve(x.T @ x + np.eye(25), x.T @ y[:, 0])
    res = L.ridge_least_squares(_m(spark, x), _m(spark, y), ridge=1.0)
    got = np.zeros(25)
    for r in res.weights.collect():
        got[r.j] = r.w
    assert np.max(np.abs(got - want)) <= 1e-6 * np.max(np.abs(want))
    objective = np.sum((x @ want - y[:, 0]) ** 2) + np.sum(want ** 2)
    assert abs(res.objective - objective) <= 1e-8 * objective
    assert res.passes > 0


def test_a_pass_of_the_ridge_fit_is_one_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("ridge-fit", "")
    try:
        x, y = _m(spark, _x(5)), _m(spark, np.arange(1.0, 41.0)[:, None])
        passes = L.ridge_least_squares(x, y).passes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert passes >= 15
    assert len(sc.statusTracker().getJobIdsForGroup("ridge-fit")) <= passes + 40


def test_blocks_of_rows_give_the_gram_product_and_split_no_row(spark, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_CELLS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        x, v = _x(6), np.arange(25.0)
        blocks = L._row_blocks(_m(spark, x))
        assert blocks.count() > 10
        assert np.allclose(L._gram_of_blocks(blocks, v), x.T @ (x @ v))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_vectors_too_long_for_a_broadcast_give_the_same_fit(spark, monkeypatch):
    x, y = _m(spark, _x(7)[:, :6]), _m(spark, np.arange(1.0, 41.0)[:, None])
    held = L.ridge_least_squares(x, y)
    monkeypatch.setattr(L, "VECTOR_BROADCAST_MAX", 0)
    joined = L.ridge_least_squares(x, y)
    assert abs(held.objective - joined.objective) <= 1e-9 * held.objective
    assert held.passes == joined.passes


def test_the_fit_report_needs_few_jobs_a_pass(spark, tmp_path):
    x = _x(8)
    cells = [("X", "A", int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    cells += [("Y", "B", i, 0, float(i % 5)) for i in range(40)]
    spark.createDataFrame(cells, "mtx string, tag string, i long, j long, value double").write.parquet(f"{tmp_path}/mtx_cells.parquet")
    shapes = spark.createDataFrame([("X", 40, 25), ("Y", 40, 1)], "mtx string, n_rows long, n_cols long")
    shapes.write.parquet(f"{tmp_path}/mtx_shapes.parquet")
    sc = spark.sparkContext
    sc.setJobGroup("fit-report", "")
    try:
        found = mtx_least_squares_report(spark, str(tmp_path)).first()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    y = np.arange(40) % 5
    w = np.linalg.solve(x.T @ x + np.eye(25), x.T @ y)
    objective = np.sum((x @ w - y) ** 2) + np.sum(w**2)
    assert abs(found.objective - objective) <= 1e-6 * objective
    assert len(sc.statusTracker().getJobIdsForGroup("fit-report")) <= found.passes + 60


def test_rows_of_unlike_length_need_few_passes(spark):
    rng = np.random.default_rng(9)
    x = np.where(rng.random((60, 150)) < 0.2, rng.integers(-4, 5, (60, 150)) / 4, 0.0) * np.geomspace(1, 40, 60)[:, None]
    x[7] = 0.0
    y = rng.integers(1, 9, (60, 1)) * 1.0
    want = np.linalg.solve(x.T @ x + np.eye(150), x.T @ y[:, 0])
    res = L.ridge_least_squares(_m(spark, x), _m(spark, y))
    got = np.zeros(150)
    for r in res.weights.collect():
        got[r.j] = r.w
    assert np.max(np.abs(got - want)) <= 1e-6 * np.max(np.abs(want))
    objective = np.sum((x @ want - y[:, 0]) ** 2) + np.sum(want**2)
    assert abs(res.objective - objective) <= 1e-8 * objective
    assert 1 <= res.passes <= 60


def test_labels_that_cancel_out_give_no_weights(spark):
    x, y = np.array([[1.0, 0, 0, 2.0], [1.0, 0, 0, 2.0]]), np.array([[3.0], [-3.0]])
    res = L.ridge_least_squares(_m(spark, x), _m(spark, y))
    assert sorted((r.j, r.w) for r in res.weights.collect()) == [(j, 0.0) for j in range(4)] and res.objective == 18.0
