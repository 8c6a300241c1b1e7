"""Join helpers: broadcast only behind a size check, salting beyond it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be sent whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    spread: Column | None = None,
    small_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with ``small`` on ``on``, broadcasting ``small`` when proven small.

    The row count of ``small`` is measured first, unless ``small_rows`` tells it. Beyond ``max_rows`` both
    sides are shuffled and hot keys of ``big`` are salted (see
    :func:`salted_join`); ``spread`` is the column of ``big`` whose hash
    picks a hot row's bucket (a deterministic choice, so task retries
    agree); without it the shuffled join is left to adaptive execution.
    """
    if (small.count() if small_rows is None else small_rows) <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    if spread is None:
        return big.join(small, on=on, how=how)
    return salted_join(big, small, on, how, spread)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str,
    spread: Column,
    big_rows: int | None = None,
) -> DataFrame:
    """Shuffled join on ``on`` that spreads hot keys of ``big`` over several tasks.

    A key is hot when it holds more than one partition's share of ``big``'s
    rows; fewer keys than there are partitions can be hot, so their list is
    small enough to broadcast. Rows of ``big`` with a hot key are split by a
    hash of ``spread`` into one bucket for each such share that the key holds;
    the ``small`` rows of that key are replicated once per bucket. Other keys
    join as usual (bucket 0).
    """
    spark = big.sparkSession
    n = big.count() if big_rows is None else big_rows
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, n // max(parts, 1))
    hot = F.broadcast(
        big.groupBy(on).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > share)
        .select(on, F.ceil(F.col("__n") / share).cast("int").alias("__buckets"))
    )
    buckets = F.coalesce("__buckets", F.lit(1))
    salted_big = big.join(hot, on, "left").withColumn(
        "__salt", F.pmod(F.xxhash64(spread), buckets).cast("int")
    )
    salted_small = small.join(hot, on, "left").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), buckets - 1))
    )
    return (
        salted_big.drop("__buckets")
        .join(salted_small.drop("__buckets"), [on, "__salt"], how)
        .drop("__salt")
    )
