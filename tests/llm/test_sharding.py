"""Shards against their laws, and the tree of rooms against a plain search."""

import random

import pytest
from pyspark.sql import functions as F

from tickgrid.llm import sharding as S


def test_the_tree_finds_the_tightest_and_the_widest_bin():
    draw, rooms, plain = random.Random(1), S.Rooms(), []
    rooms.LEAF = 4
    for n in range(3000):
        if plain and draw.random() < 0.45:
            size = draw.randint(0, 500)
            fits = [x for x in plain if x[0] >= size]
            found = rooms.tightest(size)
            assert found == (min(fits) if fits else None)
            if not found:
                found = rooms.widest()
                assert found == max(plain)
            plain.remove(found)
        else:
            entry = draw.randint(0, 400), n
            rooms.put(*entry)
            plain.append(entry)


def test_best_fit_by_hand():
    place = S.opening(10)
    assert [place(s) for s in (15, 7, 6, 4, 3, 3, 0)] == [0, 1, 2, 2, 1, 3, 3]


def test_groups_above_the_mean_stand_alone():
    shards = S.spread_evenly([100, 40, 5, 5, 5, 5, 5, 5], 4)
    assert shards[:2] == [0, 1]
    assert sorted(shards[2:]) == [2, 2, 2, 3, 3, 3]
    assert S.spread_evenly([], 3) == []
    assert S.spread_evenly([5, 3], 1) == [0, 0]


@pytest.fixture(scope="module")
def rows(spark):
    # A third of the rows are one group; names clash with the operator's own.
    made = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 1000 == 1, None).otherwise(F.concat(F.lit("g"), F.col("id") % 7001)).alias("group"),
        F.when(F.col("id") % 500 == 2, None).otherwise((F.col("id") * 37) % 1000 + 1).alias("size"), F.lit(1).alias("parcel"),
    )
    return made.repartition(5)


def test_even_shards_hold_whole_groups(rows):
    out = S.with_slots(S.shard_evenly(rows, F.col("group"), F.col("size"), 7), "doc_id").toPandas()
    assert len(out) == 30_000 and set(out.columns) == {*rows.columns, "shard", "slot"}
    assert out.groupby("group", dropna=False)["shard"].nunique().max() == 1
    sums = out.groupby("shard")["size"].sum()
    hot = out[out["group"] == "hot"]["shard"].iloc[0]
    others = sums.drop(hot)
    assert len(others) == 6 and others.max() - others.min() < 0.01 * others.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard")["slot"])


def test_shards_of_fixed_capacity_are_few(rows):
    small = rows.where(F.col("group") != "hot")
    out = S.shard_by_capacity(small, F.col("group"), F.col("size"), 500_000).toPandas()
    sums = out.groupby("shard")["size"].sum()
    assert sums.max() <= 500_000
    assert len(sums) <= 1.05 * sums.sum() / 500_000 + 1
    assert out.groupby("group")["shard"].nunique().max() == 1


def test_an_empty_table_gives_an_empty_one(rows):
    empty = rows.where(F.lit(False))
    assert S.with_slots(S.shard_evenly(empty, F.col("group"), F.col("size"), 7), "doc_id").count() == 0
    assert S.shard_by_capacity(empty, F.col("group"), F.col("size"), 10).count() == 0
