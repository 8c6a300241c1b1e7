"""Cheapest paths between all nodes of a network whose link costs are a square matrix.

The costs of all paths follow from products of the matrix with itself in which a
minimum takes the place of the sum and a sum that of the product. The first
matrix holds paths of one link, and each product doubles their greatest number
of links, so a few products suffice whatever the number of nodes.

Costs are held in square tiles, as a network in which most nodes are reached from
most others has few absent pairs. A tile has a bounded size; Spark joins the tiles
and NumPy combines one pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.operators.matrix import CELL_SCHEMA, Matrix
from tickgrid.session import materialize

#: Greatest side of a tile (1 MB of costs), and tiles along a side wanted for small networks.
TILE_MAX, TILES_LEAST = 360, 6
_TILE = "i long, j long, costs binary"


def _tiles(links: DataFrame, side: int) -> DataFrame:
    """Dense tiles of link costs; absent links cost infinity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = []
            for cells in batch.column("cells").to_pylist():
                tile = np.full((side, side), np.inf)
                for cell in cells:
                    tile[cell["r"], cell["c"]] = cell["value"]
                costs.append(tile.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("i"), batch.column("j"), pa.array(costs, pa.binary())], ["i", "j", "costs"])

    place = F.struct((F.col("i") % side).alias("r"), (F.col("j") % side).alias("c"), "value")
    grouped = links.groupBy((F.col("i") / side).cast("long").alias("i"), (F.col("j") / side).cast("long").alias("j"))
    return grouped.agg(F.collect_list(place).alias("cells")).mapInArrow(run, _TILE)


def _longer(tiles: DataFrame, side: int) -> DataFrame:
    """Costs of paths of up to twice as many links; ``fell`` tells tiles with a lower cost than before."""

    def tile(costs: bytes) -> np.ndarray:
        return np.frombuffer(costs, np.float64).reshape(side, side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done():
            fell = bool((best < before).any())
            return pa.RecordBatch.from_pydict({"i": [key[0]], "j": [key[1]], "costs": [best.tobytes()], "fell": [fell]})

        key = best = before = None
        for batch in batches:
            for row in range(batch.num_rows):
                i, j, first, second = (batch.column(c)[row].as_py() for c in ("i", "j", "first", "second"))
                if (i, j) != key:
                    if key:
                        yield done()
                    key, best, before = (i, j), np.full((side, side), np.inf), np.full((side, side), np.inf)
                if second is None:  # the tile as it was, the first of its group
                    before = tile(first)
                    best = before.copy()
                    continue
                a, b = tile(first), tile(second)
                for k in np.flatnonzero(np.isfinite(a).any(axis=0) & np.isfinite(b).any(axis=1)):
                    np.minimum(best, a[:, k, None] + b[k], out=best)
        if key:
            yield done()

    left = tiles.select("i", F.col("j").alias("k"), F.col("costs").alias("first"))
    right = tiles.select(F.col("i").alias("k"), "j", F.col("costs").alias("second"))
    pairs = left.join(right, "k").select("i", "j", "k", "first", "second")
    kept = tiles.select("i", "j", F.lit(-1).cast("long").alias("k"), F.col("costs").alias("first"), F.lit(None).cast("binary").alias("second"))
    ordered = pairs.unionByName(kept).repartition("i", "j").sortWithinPartitions("i", "j", "k")
    return ordered.mapInArrow(run, f"{_TILE}, fell boolean")


def cheapest_paths(links: Matrix, block_size: int | None = None) -> DataFrame:
    """The least total cost from every node to every other one that it reaches: ``i, j, cost``.

    A finite value above 0 at ``(i, j)`` is a one-way link from ``i`` to ``j`` at that
    cost; all others are no link. Tiles are checkpointed after each product, and the
    products end when no cost falls any more.
    """
    if links.n_rows != links.n_cols:
        raise ValueError("link costs need a square matrix")
    nodes = links.n_rows
    side = block_size or max(1, min(TILE_MAX, -(-nodes // TILES_LEAST)))
    cells = links.cells.where((F.col("value") > 0) & (F.col("value") < float("inf")) & (F.col("i") != F.col("j")))
    tiles = materialize(_tiles(cells, side))
    longest = 1
    while longest < nodes - 1:
        tiles = materialize(_longer(tiles.select("i", "j", "costs"), side))
        longest *= 2
        if tiles.where("fell").isEmpty():
            break

    def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, costs in zip(*[batch.column(c).to_pylist() for c in ("i", "j", "costs")], strict=True):
                tile = np.frombuffer(costs, np.float64).reshape(side, side)
                r, c = np.nonzero(np.isfinite(tile))
                yield pa.RecordBatch.from_pydict({"i": i * side + r, "j": j * side + c, "value": tile[r, c]})

    found = tiles.select("i", "j", "costs").mapInArrow(cells_of, CELL_SCHEMA)
    return found.where(F.col("i") != F.col("j")).select("i", "j", F.col("value").alias("cost"))
