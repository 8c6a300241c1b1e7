"""Candle streams over small feeds made up for the test."""

import datetime as dt
import os

import pytest

from tickgrid.operators import candles as C
from tickgrid.streaming.candles import stream_closed_candles, stream_late_counts

TICKS = "symbol string, moment timestamp_ntz, price double, deal_id long, arrived timestamp_ntz"


def at(day, hour, minute):
    return dt.datetime(2020, 1, day, hour, minute)


def feed(spark, folder):
    """One file per arrival day; the last two days only move time forward."""
    days = [
        [("A", at(6, 10, 1), 5.0, 1, at(6, 10, 1)), ("A", at(6, 10, 2), 7.0, 2, at(6, 10, 14)),
         ("A", at(6, 10, 3), 9.0, 3, at(6, 10, 15)), ("A", at(6, 9, 0), 1.0, 4, at(6, 9, 0))],
        [("A", at(6, 10, 4), 2.0, 5, at(7, 11, 0)), ("B", at(7, 12, 0), 3.0, 6, at(7, 12, 0)),
         ("B", at(7, 12, 0), None, 7, at(7, 12, 0))],
        [("", at(8, 0, 0), None, 0, at(8, 0, 0))],
        [("", at(9, 0, 0), None, 0, at(9, 0, 0))],
    ]
    for rows in days:
        spark.createDataFrame(rows, TICKS).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).schema


def test_late_trades_are_counted_and_left_out_of_closed_candles(spark, scratch):
    schema = feed(spark, f"{scratch}/feed")
    candles, late = stream_closed_candles(spark, f"{scratch}/feed", schema, f"{scratch}/progress", f"{scratch}/out")
    got = {(r.symbol, r.moment): (r.open, r.high, r.low, r.close) for r in C.finish(candles.read()).collect()}
    assert got == {("A", at(6, 10, 0)): (5.0, 7.0, 5.0, 7.0), ("B", at(7, 12, 0)): (3.0, 3.0, 3.0, 3.0)}
    counts = {r.batch_date.day: (r.n_counted, r.n_late) for r in late.read().collect()}
    assert counts == {6: (2, 1), 7: (1, 1), 8: (0, 0), 9: (0, 0)}
    again = stream_late_counts(spark, f"{scratch}/feed", schema, f"{scratch}/progress-late", f"{scratch}/out-late")
    assert {r.batch_date.day: (r.n_counted, r.n_late) for r in again.read().collect()} == counts


def next_job(spark, name):
    """The number of a job that runs now; jobs are numbered in the order they start."""
    spark.sparkContext.setJobGroup(name, name)
    spark.sparkContext.parallelize([0], 1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
