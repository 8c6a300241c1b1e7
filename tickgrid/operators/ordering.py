"""Global positions and prefix sums without funnelling rows into one task.

A window with no partition key moves every row to a single task. Instead the
rows are range partitioned and sorted; each partition's row count (one number
per partition) gives its offset, and a row's position is its partition's
offset plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.session import materialize

_PID = "__pid"
_MID = "__mid"


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    )
    # Positions depend on which partition a row landed in; materialising
    # once makes both uses below see the same placement.
    return materialize(tagged)


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (ties arbitrary)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _ranged(df, cols, partitions)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # One row per partition: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), _PID)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return out.withColumn(name, F.col("__off") + local + F.lit(1)).drop(_PID, _MID, "__off")


def with_dense_rank(
    df: DataFrame, col: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add the 0-based dense rank of ``col`` (ascending) to every row of ``df``.

    Ranks are computed over the distinct values only and joined back.
    """
    values = df.select(col).distinct()
    ranks = with_position(values, [col], "__p", partitions).select(
        col, (F.col("__p") - 1).alias(name)
    )
    return df.join(ranks, col)


def with_prefix_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the exclusive running sum of ``value`` in the order ``order``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _ranged(df, cols, partitions)
    totals = tagged.groupBy(_PID).agg(F.sum(value).alias("__t"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    inside = Window.partitionBy(_PID).orderBy(F.col(_MID)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = F.coalesce(F.sum(value).over(inside), F.lit(0))
    out = tagged.withColumn("__local", local).join(F.broadcast(offsets), _PID)
    return out.withColumn(name, F.col("__off") + F.col("__local")).drop(
        _PID, _MID, "__off", "__local"
    )
