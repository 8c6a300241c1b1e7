"""Matrix products on small matrices built by the tests, against NumPy."""

import numpy as np
import pytest

from tickgrid.operators import matrix as M
from tickgrid.plans.mm_job import run_mm_job
from tickgrid.sources.matrix_files import write_matrix
from tickgrid.sources.matrix_text import read_matrix_dir


def _m(spark, rows, shape=None):
    a = np.asarray(rows, dtype=float)
    cells = [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    df = spark.createDataFrame(cells, M.CELL_SCHEMA)
    n_rows, n_cols = shape or a.shape
    return M.Matrix(df, n_rows, n_cols)


def _dense(m):
    out = np.zeros(m.shape)
    for r in m.cells.collect():
        out[r.i, r.j] = r.value
    return out


M1 = [[0.572, 0.456, 0.578], [0.162, 0.287, 0.977], [0.923, 0.426, 0.252]]


def test_identity_product_returns_the_left_matrix(spark):
    a, eye = _m(spark, M1), _m(spark, np.eye(3))
    for groups in (1, 3):
        assert np.allclose(_dense(M.multiply_blocked(a, eye, groups=groups)), M1)
    assert np.allclose(_dense(M.multiply(a, eye)), M1)


def test_ragged_shapes_keep_edge_rows_and_columns(spark):
    a, b = _m(spark, [[1, 2], [3, 4], [5, 6]]), _m(spark, [[1, 0, 2], [0, 1, 3]])
    want = [[1, 2, 8], [3, 4, 18], [5, 6, 28]]
    for side in (1, 2, 3, 5):
        assert np.allclose(_dense(M.multiply_blocked(a, b, block_size=side)), want)


def test_blocked_equals_sparse_on_random_matrices(spark):
    rng = np.random.default_rng(5)
    a = np.where(rng.random((13, 9)) < 0.4, rng.integers(-4, 5, (13, 9)), 0)
    b = np.where(rng.random((9, 7)) < 0.5, rng.integers(-4, 5, (9, 7)), 0)
    ma, mb = _m(spark, a), _m(spark, b)
    for side in (1, 2, 4, 9):
        assert np.array_equal(_dense(M.multiply_blocked(ma, mb, block_size=side)), a @ b)
    assert np.array_equal(_dense(M.multiply(ma, mb)), a @ b)
    assert np.array_equal(_dense(M.chain([ma, mb, M.transpose(mb)])), a @ b @ b.T)


def test_threshold_keeps_small_nonzero_cells(spark):
    c = M.multiply(_m(spark, [[1, -1], [0.0004, 0]]), _m(spark, [[1], [1]]))
    cells = [(r.i, r.j) for r in c.cells.collect()]
    assert cells == [(1, 0)]


def test_repeated_coordinate_keeps_its_greatest_value(spark):
    df = spark.createDataFrame([(0, 0, 2.0), (0, 0, 5.0), (0, 0, float("nan"))], M.CELL_SCHEMA)
    m = M.clean(df, 1, 1)
    assert [r.value for r in m.cells.collect()] == [5.0]


def test_inner_dimensions_must_agree(spark):
    with pytest.raises(ValueError):
        M.multiply(_m(spark, [[1, 2]]), _m(spark, [[1, 2]]))


def test_power_and_float32_and_sampling(spark):
    rng = np.random.default_rng(1)
    s = np.where(rng.random((6, 6)) < 0.5, rng.integers(-2, 3, (6, 6)), 0)
    assert np.array_equal(_dense(M.power(_m(spark, s), 5)), np.linalg.matrix_power(s, 5))
    a = rng.random((5, 4))
    b = rng.random((4, 3))
    approx = _dense(M.multiply_float32(_m(spark, a), _m(spark, b)))
    bound = 1e-6 * (np.abs(a) @ np.abs(b))
    assert np.all(np.abs(approx - a @ b) <= bound)
    full = _dense(M.multiply_sampled(_m(spark, a), _m(spark, b), samples=100))
    assert np.allclose(full, a @ b)


def test_written_matrix_reads_back_and_multiplies_again(spark, scratch):
    a = _m(spark, M1)
    path = f"{scratch}/C"
    write_matrix(a, path, "C", "%.3f", num_files=2)
    with open(f"{path}/size") as f:
        assert f.read().strip() == "3\t3"
    back = read_matrix_dir(spark, path, tag="C")
    assert back.shape == (3, 3)
    assert np.allclose(_dense(back), M1)
    z = M.multiply(back, M.empty(spark, 3, 3))
    write_matrix(z, f"{scratch}/Z", "C", "%.6f")
    with open(f"{scratch}/Z/size") as f:
        assert f.read().strip() == "3\t3"
    assert read_matrix_dir(spark, f"{scratch}/Z").cells.count() == 0


def test_matrix_job_over_text_directories(spark, scratch):
    import os

    os.makedirs(f"{scratch}/store/A/data")
    os.makedirs(f"{scratch}/store/B/data")
    with open(f"{scratch}/store/A/size", "w") as f:
        f.write("3\t2\n")
    with open(f"{scratch}/store/B/size", "w") as f:
        f.write("2 3")
    with open(f"{scratch}/store/A/data/part-0", "w") as f:
        # Invented entries: mixed separators, an exponent, a bad value, a repeat.
        f.write("A\t0\t0\t1\nA 0  1\t2.0e0\n\n  A\t1\t0\t3\tx\nA\t1\t1\t4\nA\t2\t0\t5\n"
                "A\t2\t1\t6\nA\t2\t1\t1\nA\t0\t0\tnan\nZ\t0\t0\t1\n")
    with open(f"{scratch}/store/B/data/part-0", "w") as f:
        f.write("B\t0\t0\t1\nB\t0\t2\t2\nB\t1\t1\t1\nB\t1\t2\t3\n")
    c = run_mm_job(spark, f"{scratch}/store", f"{scratch}/C", "A", "B")
    assert np.array_equal(_dense(c), [[1, 2, 8], [3, 4, 18], [5, 6, 28]])
    with open(f"{scratch}/C/size") as f:
        assert f.read().strip() == "3\t3"
    names = os.listdir(f"{scratch}/C")
    assert not [n for n in names if n.startswith("_attempt")]
    bad = {r.reason for r in spark.read.parquet(f"{scratch}/C/quarantine").collect()}
    assert bad == {"value", "tag"}


def test_shuffled_product_salts_a_hot_inner_index(spark):
    rng = np.random.default_rng(11)
    a = np.where(rng.random((60, 8)) < 0.2, rng.integers(-3, 4, (60, 8)), 0)
    a[:, 3] = rng.integers(1, 4, 60)  # one inner index holds most left entries
    b = np.where(rng.random((8, 5)) < 0.6, rng.integers(-3, 4, (8, 5)), 0)
    b[3, :] = 2
    got = M.multiply(_m(spark, a), _m(spark, b), max_broadcast=0)
    plan = got.cells._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan
    assert np.array_equal(_dense(got), a @ b)


def test_entries_of_several_directories_and_sorted_cells(spark, scratch):
    from tickgrid.sources.matrix_text import read_entries

    a = _m(spark, [[1, 0], [0, 2]])
    write_matrix(a, f"{scratch}/P", "A", "%.1f")
    write_matrix(a, f"{scratch}/Q", "B", "%.1f")
    e = read_entries(spark, f"{scratch}/P", f"{scratch}/Q")
    assert sorted(tuple(r) for r in e.collect()) == [
        ("A", 0, 0, 1.0), ("A", 1, 1, 2.0), ("B", 0, 0, 1.0), ("B", 1, 1, 2.0)
    ]
    sides, unknown = M.split_by_tag(e.unionByName(spark.createDataFrame([("Z", 0, 0, 1.0)], e.schema)))
    assert sides.count() == 4 and unknown.count() == 1
    cells = [(r.i, r.j) for r in M.sort_cells(a).collect()]
    assert cells == [(0, 0), (1, 1)]


def test_powers_of_a_full_matrix_are_multiplied_over_tiles(spark, monkeypatch):
    a = np.random.default_rng(2).integers(-2, 3, (12, 12)).astype(float)
    cells = [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    tiled, product = [], M._blocked
    monkeypatch.setattr(M, "_blocked", lambda *args: tiled.append(args) or product(*args))
    got = np.zeros((12, 12))
    for r in M.power(M.Matrix(spark.createDataFrame(cells, M.CELL_SCHEMA), 12, 12), 5).cells.collect():
        got[r.i, r.j] = r.value
    assert len(tiled) == 3
    assert np.allclose(got, np.linalg.matrix_power(a, 5))
