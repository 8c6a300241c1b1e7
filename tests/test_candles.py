"""Candle job on small trade files built by the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickgrid.operators import candles as C

# Invented trades: boundaries at 10:00 and 18:00, a shared millisecond
# settled by the deal number, rounding halves, two column orders, negative
# prices and deal numbers beyond 2**31.
A_CSV = """#SYMBOL,X1,MOMENT,ID_DEAL,PRICE_DEAL,X2,X3,X4
AAH1,F,20110111095959999,1,99.00000,1,10,S
AAH1,F,20110111100000000,3,30.25000,1,10,S
AAH1,F,20110111100000000,2,30.45000,1,10,B
AAH1,F,20110111100200000,4,31.00000,1,10,B
AAH1,F,20110111100459999,6,29.95000,1,10,S
AAH1,F,20110111100459999,5,28.04000,1,10,S
AAH1,F,20110111100500000,7,32.00000,1,10,B
AAH1,F,20110111180000000,8,77.00000,1,10,B
"""
B_CSV = """PRICE_DEAL,ID_DEAL,#SYMBOL,MOMENT
-2.50000,3000000000,XAAH1,20110111164000000
-3.50000,3000000001,XAAH1,20110111164000001
33.00000,9,AAH1,20110112100000000
"""
EXPECTED = [
    "AAH1,20110111100000000,30.5,31.0,28.0,30.0",
    "AAH1,20110111100500000,32.0,32.0,32.0,32.0",
    "AAH1,20110112100000000,33.0,33.0,33.0,33.0",
    "XAAH1,20110111164000000,-2.5,-2.5,-3.5,-3.5",
]


@pytest.fixture
def trade_dir(scratch):
    d = os.path.join(scratch, "inbox")
    os.makedirs(d)
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write(A_CSV)
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write(B_CSV)
    return d


def _lines_of(candles):
    return sorted(r.line for r in C.format_line(candles).select("line").collect())


def test_price_minus_one_is_an_ordinary_price(spark):
    rows = [("S-P", "2020-01-06 10:00:00", -1.0, 1), ("S-P", "2020-01-06 10:01:00", -3.0, 2)]
    t = spark.createDataFrame(rows, "symbol string, ts string, price double, deal_id long").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )
    r = C.build_candles(t, date_from=None, date_to=None, time_to="1800").first()
    assert (r.open, r.high, r.low, r.close) == (-1.0, -1.0, -3.0, -3.0)


def test_candle_query_has_one_exchange_and_pushes_the_date_range(spark, sf001):
    from tickgrid.plans.candle_reports import candle_build

    plan = candle_build(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters" in plan and "moment" in plan.split("PushedFilters")[1][:300]
    assert "Python" not in plan
