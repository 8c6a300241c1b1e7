"""Columns of a sparse matrix that are most alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickgrid.operators.gram import column_products
from tickgrid.operators.matrix import BROADCAST_MAX_CELLS, Matrix


def _best(a: np.ndarray, j: np.ndarray, units: np.ndarray, k: int, top: int):
    """The ``k`` greatest ``units`` of each ``a`` and their ranks; equal ones keep their order."""
    order = np.argsort(a * (top + 1) + (top - units), kind="stable")
    a = a[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    kept = order[rank < k]
    return a[rank < k], j[kept], units[kept], rank[rank < k] + 1


def similar_columns(m: Matrix, k: int = 10, digits: int = 9, max_broadcast: int = BROADCAST_MAX_CELLS) -> DataFrame:
    """The ``k`` columns with the greatest cosine above 0 for each column: ``i, rank, j, cosine``.

    Only columns that share a row are ever paired. The task that owns a column meets
    all of its pairs and keeps the ``k`` best so far, so pairs are neither stored nor
    shuffled; ``max_broadcast`` is the number of cells sent to every task at a time.
    Cosines are rounded to ``digits`` decimals, which also decides ties; equal ones
    rank by the least ``j``. Columns without a non-zero value appear nowhere.
    """
    top = 10**digits

    def finish(products):
        left, found, size = None, [], 0

        def merged():
            a, j, units = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.argsort(j, kind="stable")
            return _best(a[order], j[order], units[order], k, top)

        for p in products:
            left = p.left
            cosine = p.dots / np.sqrt(p.left.squares[p.a] * p.right.squares[p.b])
            units = np.minimum(np.floor(cosine * top + 0.5), top).astype("i8")
            i, j = p.left.ids[p.a], p.right.ids[p.b]
            kept = (units > 0) & (i != j)
            found.append(_best(p.a[kept], j[kept], units[kept], k, top)[:3])
            size += len(found[-1][0])
            if size > 4 * k * len(left.ids):
                found = [merged()[:3]]
                size = len(found[0][0])
        if found:
            a, j, units, rank = merged()
            columns = left.ids[a], rank.astype("i4"), j, units / top
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "rank", "j", "cosine"])

    return column_products(m, finish, "i bigint, rank int, j bigint, cosine double", max_broadcast)
