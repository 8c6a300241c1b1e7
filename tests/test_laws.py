"""Queries whose result is stated by a law rather than by one exact table."""

import numpy as np
from pyspark.sql import functions as F

from tickgrid.plans import candle_reports, matrix_reports
from tickgrid.plans.tables import load


def _session_lines(spark, tables_dir):
    c = candle_reports.hourly_session_candles(spark, tables_dir)
    from tickgrid.operators.candles import format_line

    return [r.line for r in format_line(c).orderBy("symbol", "moment").select("line").collect()]


def test_file_plan_bounds_every_file_load(spark, sf001):
    plan = {r.symbol: r.file_no for r in candle_reports.liquidity_file_plan(spark, sf001).collect()}
    loads = {
        r.symbol: r["count"]
        for r in load(spark, sf001, "ticks").where(F.col("price").isNotNull()).groupBy("symbol").count().collect()
    }
    assert set(plan) == set(loads) and set(plan.values()) <= set(range(10))
    per_file = [0] * 10
    for s, f in plan.items():
        per_file[f] += loads[s]
    assert max(per_file) <= sum(loads.values()) / 10 + max(loads.values())


def _dense(spark, tables_dir, name):
    m = matrix_reports.matrix(spark, tables_dir, name)
    a = np.zeros(m.shape)
    for r in m.cells.collect():
        a[r.i, r.j] = r.value
    return a


def test_eigenpair_and_ridge_fit_on_the_tables(spark, sf001):
    x = _dense(spark, sf001, "X")
    s, u = np.linalg.eigh(x.T @ x)
    want = u[:, -1] if u[:, -1].sum() > 0 else -u[:, -1]
    got = {r.j: (r.v, r["lambda"]) for r in matrix_reports.mtx_power_iteration(spark, sf001).collect()}
    v = np.array([got[j][0] for j in range(x.shape[1])])
    assert np.max(np.abs(v - want)) <= 1e-6 * np.max(np.abs(want))
    assert abs(got[0][1] - s[-1]) <= 1e-9 * s[-1]
    y = _dense(spark, sf001, "Y")[:, 0]
    w_want = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    w = {r.j: r.w for r in matrix_reports.mtx_least_squares(spark, sf001).collect()}
    w_got = np.array([w[j] for j in range(x.shape[1])])
    assert np.max(np.abs(w_got - w_want)) <= 1e-6 * np.max(np.abs(w_want))


def test_sampled_product_is_exact_when_every_index_is_kept(spark, sf001):
    from tickgrid.operators import matrix as M

    x = matrix_reports.matrix(spark, sf001, "X")
    w = matrix_reports.matrix(spark, sf001, "W")
    exact = {(r.i, r.j): r.value for r in M.multiply(x, w).cells.collect()}
    full = {(r.i, r.j): r.value for r in M.multiply_sampled(x, w, samples=10**12).cells.collect()}
    assert full.keys() == exact.keys()
    assert all(abs(full[k] - exact[k]) <= 1e-9 * max(1.0, abs(exact[k])) for k in exact)
    estimate = {(r.i, r.j): r.value for r in matrix_reports.mtx_product_sampled(spark, sf001).collect()}
    assert estimate
