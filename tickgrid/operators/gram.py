"""Products of a sparse matrix's columns with one another.

A join of cells on their row makes one row for each term of every sum, and nearly
every pair of columns has its own sum, so adding up before the shuffle hardly
helps. Here each task owns some columns and receives the matrix in parts of whole
columns. Its sums are complete at once, and only cells are shuffled, in packed form.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.operators.matrix import BROADCAST_MAX_CELLS, EPS, Matrix

# Cells packed together, fewest cells that are worth a task, and terms added up at once.
PACK_CELLS = 500_000
TASK_CELLS = 10_000
STEP_TERMS = 1_000_000
# The part that holds the task's own columns; it comes first.
OWN = -1

_PACKED = "task int, part int, size bigint, i binary, j binary, value binary"


class Columns(NamedTuple):
    """Whole columns: their numbers, ascending, and each one's sum of squares."""

    ids: np.ndarray
    squares: np.ndarray


class Products(NamedTuple):
    """Sums for pairs of columns, ordered by ``a``, then ``b``: places in ``left`` and ``right``."""

    left: Columns
    right: Columns
    a: np.ndarray
    b: np.ndarray
    dots: np.ndarray


def _pack(tasks: int, parts: int):
    """Cells in as few bytes as they need, by owning task and, for all tasks, by part."""

    def narrow(x: np.ndarray) -> bytes:
        return x.astype(np.min_scalar_type(int(x.max())).newbyteorder("<")).tobytes()

    def cut(held):
        i, j, value = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        mixed = (j.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        exact = np.array_equal(value.astype("<f4"), value)
        for own, count in ((True, tasks), (False, parts)):
            group = (mixed % np.uint64(count)).astype("i8")
            order = np.argsort(group, kind="stable")
            found, starts = np.unique(group[order], return_index=True)
            for n, at in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
                packed = narrow(i[at]), narrow(j[at]), value[at].astype("<f4" if exact else "<f8").tobytes()
                row = (n, OWN) if own else (None, n)
                types = pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()
                columns = [pa.array([x], t) for x, t in zip((*row, len(at), *packed), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["task", "part", "size", "i", "j", "value"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACK_CELLS:
                yield from cut(held)
                held, size = [], 0
        if size:
            yield from cut(held)

    return run


def _parts(batches) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray]]:
    """Each part's task, number and cells; pieces of a part come one after another."""
    part, held = None, []
    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            key = row["task"], row["part"]
            if held and key != part:
                yield part, *(np.concatenate(c) for c in zip(*held, strict=True))
                held = []
            part, size = key, row["size"]
            kinds = zip(("i", "j", "value"), "uuf", strict=True)
            held.append([np.frombuffer(row[c], f"<{k}{len(row[c]) // size}") for c, k in kinds])
    if held:
        yield part, *(np.concatenate(c) for c in zip(*held, strict=True))


def _multiply(batches) -> Iterator[Products]:
    """All products of a task's columns with those of each part."""
    owner = None
    for (task, part), i, j, value in _parts(batches):
        if part != OWN and task != owner:
            continue  # no column fell to this task
        ids, place = np.unique(j, return_inverse=True)
        value = value.astype("f8")
        columns = Columns(ids.astype("i8"), np.bincount(place, value * value))
        if part == OWN:
            order = np.lexsort((i, place))
            owner, left, rows, a, x = task, columns, i[order], place[order], value[order]
            first = np.searchsorted(a, np.arange(len(ids) + 1))
            continue
        order = np.lexsort((place, i))
        i, place, y = i[order], place[order], value[order]
        met, start, count = np.unique(i, return_index=True, return_counts=True)
        at = np.minimum(np.searchsorted(met, rows), len(met) - 1)
        terms = np.where(met[at] == rows, count[at], 0)
        before = np.concatenate([[0], np.cumsum(terms)])
        column = 0
        while column < len(first) - 1:
            # A column has at most one term for each cell of the part.
            end = np.searchsorted(before[first], before[first[column]] + STEP_TERMS, "right") - 1
            end = max(column + 1, int(end))
            cells = slice(first[column], first[end])
            n = terms[cells]
            other = np.repeat(start[at[cells]] - before[cells] + before[cells.start], n) + np.arange(n.sum())
            pair = np.repeat((a[cells] - column) * len(ids), n) + place[other]
            order = np.argsort(pair)
            pair = pair[order]
            if len(pair):
                new = np.flatnonzero(np.diff(pair, prepend=-1))
                dots = np.add.reduceat((np.repeat(x[cells], n) * y[other])[order], new)
                at_left, at_right = np.divmod(pair[new], len(ids))
                yield Products(left, columns, at_left + column, at_right, dots)
            column = end


def column_products(m: Matrix, finish, schema: str, part_cells: int = BROADCAST_MAX_CELLS) -> DataFrame:
    """What ``finish`` makes of each task's :class:`Products`, as rows of ``schema``.

    Every column belongs to one task, which meets it with all columns that share a
    row with it. A task holds its own columns and one part of about ``part_cells``
    cells at a time.
    """
    spark = m.cells.sparkSession
    cells = m.cells.where(F.col("value") != 0).select("i", "j", "value")
    held = cells.count()
    parts = held // max(part_cells, 1) + 1
    tasks = max(min(2 * spark.sparkContext.defaultParallelism, held // TASK_CELLS + 1), held // BROADCAST_MAX_CELLS + 1)
    everywhere = F.sequence(F.lit(0), F.lit(tasks - 1))
    sent = cells.mapInArrow(_pack(tasks, parts), _PACKED).withColumn(
        "task", F.explode(F.when(F.col("task").isNull(), everywhere).otherwise(F.array("task")))
    )
    dealt = sent.repartitionById(tasks, F.col("task")).sortWithinPartitions("task", "part")
    return dealt.mapInArrow(lambda batches: finish(_multiply(batches)), schema)


def gram(m: Matrix, eps: float = EPS) -> Matrix:
    """``m`` transposed times ``m``, without cells of at most ``eps``."""

    def finish(products):
        for p in products:
            kept = np.abs(p.dots) > eps
            columns = p.left.ids[p.a[kept]], p.right.ids[p.b[kept]], p.dots[kept]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "value"])

    return Matrix(column_products(m, finish, "i bigint, j bigint, value double"), m.n_cols, m.n_cols)
