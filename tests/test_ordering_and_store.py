"""Global positions, prefix sums and tables of batches, against brute force."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickgrid.operators import trades as TR
from tickgrid.operators.ordering import with_dense_rank, with_position, with_prefix_sum


def test_positions_are_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit(1).alias("w"))
    got = {r.k: r.pos for r in with_position(df, ["k"], "pos", partitions=7).collect()}
    assert got == {k: k + 1 for k in range(5000)}


def test_dense_rank_and_prefix_sum(spark):
    rows = [("b", 3), ("a", 1), ("b", 2), ("c", 5), ("a", 4)]
    df = spark.createDataFrame(rows, "s string, n long")
    ranks = {(r.s, r.n): r.rk for r in with_dense_rank(df, "s", "rk").collect()}
    assert ranks == {("a", 1): 0, ("a", 4): 0, ("b", 2): 1, ("b", 3): 1, ("c", 5): 2}
    sums = {r.s + str(r.n): r.before for r in with_prefix_sum(df, ["s", "n"], "n", "before", 3).collect()}
    assert sums == {"a1": 0, "a4": 1, "b2": 5, "b3": 7, "c5": 10}


def greatest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def deliveries(spark):
    """Made-up deliveries of six deals over three days, each deal twice."""
    rows = [(n % 6, f"S{n % 2}", float(n), dt.datetime(2020, 1, 6 + n // 4, 10, n), f"f{n}") for n in range(12)]
    return spark.createDataFrame(rows, "deal_id long, symbol string, price double, arrived timestamp_ntz, source_file string")


def test_choosing_a_delivery_moves_each_column_once(spark):
    ticks = deliveries(spark)
    for pick, kept in ((TR.first_delivery, range(6)), (TR.latest_delivery, range(6, 12))):
        found = pick(ticks)
        assert found.columns == ticks.columns
        assert {(r.deal_id, r.price, r.source_file) for r in found.collect()} == {(n % 6, float(n), f"f{n}") for n in kept}
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        chosen = next(line for line in plan.splitlines() if "Aggregate [deal_id" in line)
        # Once to see whether it is missing, and once as the value.
        assert len(re.findall(r"price#\d+", chosen)) == 2
