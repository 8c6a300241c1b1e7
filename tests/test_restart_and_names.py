"""Ties with nulls, file names of symbols, open dates, cancelled products and unfinished output."""

import datetime as dt
import os
import urllib.parse

import numpy as np
import pytest

from tickgrid.operators import candles as C
from tickgrid.operators import linalg as L
from tickgrid.operators import matrix as M
from tickgrid.operators import trades as T
from tickgrid.plans import mm_job
from tickgrid.plans.mm_job import run_mm_job

CANDLES = "symbol string, moment timestamp_ntz, open double, high double, low double, close double"


def test_a_null_wins_a_tie_for_the_latest_delivery_and_loses_one_for_the_first(spark):
    at = dt.datetime(2020, 1, 6, 10)
    rows = [(1, None, at, "f"), (1, 5.0, at, "f")]
    ticks = spark.createDataFrame(rows, "deal_id long, price double, arrived timestamp_ntz, source_file string")
    assert T.latest_delivery(ticks).first().price is None
    assert T.first_delivery(ticks).first().price == 5.0


def test_an_open_date_keeps_the_last_day(spark):
    rows = [("A", dt.datetime(9999, 12, 31, 12), 1.0, 1)]
    trades = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, price double, deal_id long")
    assert C.select_trades(trades, date_from="20200101", date_to=None).count() == 1


def test_unfinished_output_is_neither_mixed_with_new_files_nor_called_complete(spark, scratch):
    os.makedirs(f"{scratch}/out/data")
    lines = spark.createDataFrame([], "file_path string, line_no long, line string")
    with pytest.raises(FileExistsError):
        run_mm_job(spark, lines, f"{scratch}/out", "G", "H")
    assert not os.path.exists(f"{scratch}/out/size")


def test_a_rerun_after_a_killed_run_gives_the_whole_product(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([
        ("store/G/size", 1, "2\t2"), ("store/H/size", 1, "2\t1"), ("store/G/data/a", 1, "A\t1\t0\t2.5"),
        ("store/H/data/a", 1, "B 0 0 2"), ("store/H/data/a", 2, "B 0 0 ?"),
    ], "file_path string, line_no long, line string")
    with monkeypatch.context() as killed:
        # A killed process neither publishes nor tidies up.
        killed.setattr(mm_job.hadoop_fs, "remove_own", lambda *_: None)
        with pytest.raises(mm_job.JobStopped):
            run_mm_job(spark, lines, f"{scratch}/C", "G", "H", stop_after="pass2")
    assert [f.startswith("_attempt-C-") for f in os.listdir(scratch)] == [True]
    run_mm_job(spark, lines, f"{scratch}/C", "G", "H")
    assert sorted(os.listdir(f"{scratch}/C")) == [".size.crc", "data", "quarantine", "size"]
    assert [r.value for r in spark.read.text(f"{scratch}/C/data").collect()] == ["C\t1\t0\t5.000"]
    assert spark.read.parquet(f"{scratch}/C/quarantine").count() == 1


def test_solvers_raise_when_stopped_early_and_separate_close_eigenvalues(spark):
    x = np.diag([1.0, 0.98, 0.97, 0.96, 0.95, 0.5])
    m = M.Matrix(spark.createDataFrame([(k, k, float(x[k, k])) for k in range(6)], M.CELL_SCHEMA), 6, 6)
    with pytest.raises(ArithmeticError):
        L.top_eigenpair(m, max_passes=3)
    with pytest.raises(ArithmeticError):
        L.ridge_least_squares(m, M.Matrix(spark.createDataFrame([(k, 0, 1.0) for k in range(6)], M.CELL_SCHEMA), 6, 1), max_passes=1)
    got = {r.j: r.v for r in L.top_eigenpair(m, block=5).vector.collect()}
    assert abs(got[0] - 1) < 1e-6 and all(abs(got[k]) < 1e-6 for k in range(1, 6))
