"""Shards that never part the rows of a group, by best-fit-decreasing bin packing.

Groups are sorted by size and each enters the bin with the least room that still
holds it; the bins are kept in a balanced tree by their room. Packing runs in two
levels. Every task packs its groups into parcels of a fixed capacity, a small
part of a shard's. The parcels, whose number depends on the shards and not on the
groups, are then packed into the shards in the same way.

``shard_evenly`` fills a given number of shards to nearly equal size: each has
the mean size as its capacity, and what fits nowhere goes where most room is. A
group above the mean has a shard of its own, and the others share the rest.
``shard_by_capacity`` opens a shard only where a parcel fits in none, so few are
needed; a group larger than the capacity is alone in its shard.

Groups are rows with an equal, null or not, group key; equal keys are one group
whatever their number of rows. Null sizes count as 0. Other columns pass through.
An empty table gives an empty table.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.operators.ordering import with_position
from tickgrid.session import write_once

#: Parcels in a shard of mean size, for shards of even size and of fixed capacity.
EVEN_PARCELS, FIXED_PARCELS = 512, 32


class Rooms:
    """Bins by their room, in a tree of two levels whose leaves split at ``LEAF`` entries."""

    LEAF = 256

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = []
        self.greatest: list[tuple[int, int]] = []

    def put(self, room: int, bin: int) -> None:
        at = min(bisect_left(self.greatest, (room, bin)), len(self.leaves) - 1)
        if at < 0:
            self.leaves, at = [[]], 0
            self.greatest = [(room, bin)]
        leaf = self.leaves[at]
        insort(leaf, (room, bin))
        self.greatest[at] = leaf[-1]
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]
            self.greatest[at : at + 1] = [leaf[half - 1], leaf[-1]]

    def _take(self, at: int, place: int) -> tuple[int, int]:
        leaf = self.leaves[at]
        found = leaf.pop(place)
        if leaf:
            self.greatest[at] = leaf[-1]
        else:
            del self.leaves[at], self.greatest[at]
        return found

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room that holds ``size``, if any does."""
        at = bisect_left(self.greatest, (size, -1))
        return self._take(at, bisect_left(self.leaves[at], (size, -1))) if at < len(self.leaves) else None

    def widest(self) -> tuple[int, int]:
        """Take out the bin with the most room."""
        return self._take(-1, -1)


def opening(capacity: int) -> Callable[[int], int]:
    """A packer that opens a bin of ``capacity`` for what fits in none; call it with falling sizes."""
    rooms, opened = Rooms(), 0

    def place(size: int) -> int:
        nonlocal opened
        found = rooms.tightest(size)
        if not found:
            found, opened = (capacity, opened), opened + 1
        if found[0] > size:
            rooms.put(found[0] - size, found[1])
        return found[1]

    return place


def spread_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of the falling ``sizes``, filling ``shards`` to nearly equal sums."""
    rest, alone = sum(sizes), 0
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) >= rest:
        rest -= sizes[alone]
        alone += 1
    rooms = Rooms()
    for bin in range(alone, shards):
        rooms.put(-(-rest // (shards - alone)), bin)
    out = list(range(alone))
    for size in sizes[alone:]:
        room, bin = rooms.tightest(size) or rooms.widest()
        rooms.put(room - size, bin)
        out.append(bin)
    return out


def parcels_of(groups: DataFrame, capacity: int) -> DataFrame:
    """Add the parcel of each group; every task packs its own groups in falling order of size."""

    def run(batches):
        place, first = opening(capacity), TaskContext.get().partitionId() << 32
        for batch in batches:
            parcels = [first + place(size) for size in batch.column("size").to_pylist()]
            yield batch.append_column("parcel", pa.array(parcels, pa.int64()))

    ordered = groups.sortWithinPartitions(F.desc("size"), "group")
    return ordered.mapInArrow(run, "group binary, size long, parcel long")


def _sharded(
    df: DataFrame, group: Column, size: Column, capacity_of: Callable[[int], int], assign: Callable[[list[int]], list[int]]
) -> DataFrame:
    keyed = df.select(
        F.struct(*df.columns).alias("row"), F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"), digest(group).alias("group")
    )
    groups = write_once(keyed.groupBy("group").agg(F.sum("size").alias("size")))
    packed = write_once(parcels_of(groups, capacity_of(groups.agg(F.sum("size")).first()[0] or 0)))
    # One number for each parcel; their count is bounded by the shards and the tasks.
    parcels = packed.groupBy("parcel").agg(F.sum("size").alias("size")).toArrow()
    sizes, names = parcels.column("size").to_numpy(), parcels.column("parcel").to_numpy()
    order = np.lexsort([names, -sizes])
    shards = pa.array(assign(sizes[order].tolist()), pa.int32())
    table = df.sparkSession.createDataFrame(pa.table({"parcel": names[order], "shard": shards}))
    chosen = packed.join(F.broadcast(table), "parcel").select("group", "shard")
    return keyed.join(chosen, "group").select("row.*", "shard")


def digest(group: Column) -> Column:
    """128 bits of a group key, null included."""
    return F.unhex(F.md5(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).cast("binary")))


def shard_evenly(df: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, so that the shards' sums of ``size`` are nearly equal."""
    return _sharded(
        df, group, size, lambda total: max(1, total // (shards * EVEN_PARCELS)), lambda sizes: spread_evenly(sizes, shards)
    )


def shard_by_capacity(df: DataFrame, group: Column, size: Column, capacity: int) -> DataFrame:
    """Add ``shard``, from 0, in as few shards of ``capacity`` as best fit finds."""

    def assign(sizes):
        place = opening(capacity)
        return [place(size) for size in sizes]

    return _sharded(df, group, size, lambda total: max(1, capacity // FIXED_PARCELS), assign)


def with_slots(df: DataFrame, *order: str) -> DataFrame:
    """Add ``slot``, each row's place in its ``shard``, gapless from 0, by the columns ``order``."""
    placed = with_position(df, ["shard", *order])
    first = placed.groupBy("shard").agg(F.min("pos").alias("first"))
    # one row for each shard
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("pos") - F.col("first")).drop("pos", "first")
