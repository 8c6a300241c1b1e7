"""Sparse matrices as coordinate tables and their products.

A :class:`Matrix` is a DataFrame of cells ``(i bigint, j bigint, value
double)`` with its declared shape kept on the driver. Absent cells are zero.
Products are joins on the inner index followed by a sum per output cell:
Catalyst chooses the join (broadcast only after a size check here), and the
sum runs as a partial plus final hash aggregate, so an output cell fed by
many inner indices is pre-summed before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickgrid.operators.joins import salted_join
from tickgrid.session import materialize

EPS = 1e-9
# Largest entry count of a side that may be broadcast to every executor.
BROADCAST_MAX_CELLS = 4_000_000
# Largest tile side of the blocked product: two dense tiles of this side are
# 4 MiB, which every Python worker can hold.
TILE_MAX = 512
# Share of stored cells from which a product over dense tiles is the cheaper one.
DENSE_SHARE = 0.05

CELL_SCHEMA = T.StructType(
    [
        T.StructField("i", T.LongType(), False),
        T.StructField("j", T.LongType(), False),
        T.StructField("value", T.DoubleType(), False),
    ]
)


@dataclass(frozen=True)
class Matrix:
    """Cells ``(i, j, value)`` with a declared ``n_rows`` x ``n_cols`` shape."""

    cells: DataFrame
    n_rows: int
    n_cols: int

    @property
    def shape(self) -> tuple[int, int]:
        return (self.n_rows, self.n_cols)


def empty(spark: SparkSession, n_rows: int, n_cols: int) -> Matrix:
    """A zero matrix of the given shape."""
    return Matrix(spark.createDataFrame([], CELL_SCHEMA), int(n_rows), int(n_cols))


def shape_of(shapes: DataFrame, name: str) -> tuple[int, int]:
    """Declared shape of matrix ``name`` from a ``(mtx, n_rows, n_cols)`` table."""
    rows = shapes.where(F.col("mtx") == name).select("n_rows", "n_cols").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"matrix {name!r} has {len(rows)} declared shapes")
    return int(rows[0][0]), int(rows[0][1])


def in_shape(n_rows: int, n_cols: int):
    """Predicate: the cell's indices lie inside the shape."""
    return (
        (F.col("i") >= 0) & (F.col("i") < n_rows) & (F.col("j") >= 0) & (F.col("j") < n_cols)
    )


def dedupe_cells(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One value per coordinate, the greatest non-NaN one."""
    return (
        cells.where(~F.isnan("value"))
        .groupBy(*keys, "i", "j")
        .agg(F.max("value").alias("value"))
    )


def sum_cells(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add up the non-NaN partial values of each coordinate."""
    return (
        cells.where(~F.isnan("value"))
        .groupBy(*keys, "i", "j")
        .agg(F.sum("value").alias("value"))
    )


def drop_zeros(cells: DataFrame, eps: float = EPS) -> DataFrame:
    """Keep cells with ``|value| > eps``; NaN cells are dropped."""
    return cells.where((F.abs("value") > eps) & ~F.isnan("value"))


def clean(cells: DataFrame, n_rows: int, n_cols: int) -> Matrix:
    """Entries inside the shape and not NaN; a repeated coordinate keeps its max."""
    kept = cells.select("i", "j", "value").where(in_shape(n_rows, n_cols))
    return Matrix(dedupe_cells(kept), n_rows, n_cols)


def from_tables(mtx_cells: DataFrame, mtx_shapes: DataFrame, name: str) -> Matrix:
    """Matrix ``name`` from entry and shape tables (tags are not consulted).

    The cleaned cells are checkpointed once: an operand is typically read by
    a size check and by one or both sides of a join.
    """
    n_rows, n_cols = shape_of(mtx_shapes, name)
    m = clean(mtx_cells.where(F.col("mtx") == name), n_rows, n_cols)
    return Matrix(materialize(m.cells), n_rows, n_cols)


def transpose(m: Matrix) -> Matrix:
    return Matrix(
        m.cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "value"), m.n_cols, m.n_rows
    )


def scale(m: Matrix, factor: float) -> Matrix:
    return Matrix(m.cells.withColumn("value", F.col("value") * F.lit(float(factor))), m.n_rows, m.n_cols)


def _check_inner(a: Matrix, b: Matrix) -> None:
    if a.n_cols != b.n_rows:
        raise ValueError(
            f"inner dimensions differ: {a.n_rows}x{a.n_cols} times {b.n_rows}x{b.n_cols}"
        )


def join_inner(left: DataFrame, right: DataFrame, max_cells: int) -> DataFrame:
    """Join ``(i, k, x)`` with ``(k, j, y)`` on ``k``, broadcasting a proven-small side.

    Beyond the broadcast bound both sides are shuffled, with hot inner
    indices of the left side salted by row (see
    :func:`tickgrid.operators.joins.salted_join`).
    """
    if right.count() <= max_cells:
        return left.join(F.broadcast(right), "k")
    n_left = left.count()
    if n_left <= max_cells:
        return F.broadcast(left).join(right, "k")
    return salted_join(left, right, "k", "inner", F.col("i"), big_rows=n_left)


def _finish(summed: DataFrame, eps: float | None) -> DataFrame:
    if eps is None:
        return summed.where(F.col("value") != 0)
    return drop_zeros(summed, eps)


def multiply(
    a: Matrix, b: Matrix, eps: float | None = EPS, max_broadcast: int = BROADCAST_MAX_CELLS
) -> Matrix:
    """Sparse product ``a x b`` over stored cells only.

    A side with at most ``max_broadcast`` cells is broadcast; otherwise both
    sides are shuffled on the inner index with hot indices salted, and the
    partial products are pre-summed per output cell before the final
    shuffle.

    ``eps`` drops cells with ``|value| <= eps`` from the result; ``None``
    keeps every cell with a non-zero sum (for intermediate factors of a
    chain, where the threshold applies to the final sum only).
    """
    _check_inner(a, b)
    left = a.cells.select("i", F.col("j").alias("k"), F.col("value").alias("x"))
    right = b.cells.select(F.col("i").alias("k"), "j", F.col("value").alias("y"))
    joined = join_inner(left, right, max_broadcast)
    summed = joined.groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("value"))
    return Matrix(_finish(summed, eps), a.n_rows, b.n_cols)


def multiply_float32(
    a: Matrix, b: Matrix, eps: float = EPS, max_broadcast: int = BROADCAST_MAX_CELLS
) -> Matrix:
    """Approximate product with single-precision operands and products.

    Values travel through the join as 4-byte floats and each product is
    rounded to float; the sum per cell is kept in double. Each term is then
    within about ``3 * 2**-24`` of its exact value, so a cell is within
    ``2e-7 * S`` of exact, where ``S`` is the sum of ``|a_ik * b_kj|``.
    """
    _check_inner(a, b)
    left = a.cells.select("i", F.col("j").alias("k"), F.col("value").cast("float").alias("x"))
    right = b.cells.select(F.col("i").alias("k"), "j", F.col("value").cast("float").alias("y"))
    joined = join_inner(left, right, max_broadcast)
    summed = joined.groupBy("i", "j").agg(
        F.sum((F.col("x") * F.col("y")).cast("float").cast("double")).alias("value")
    )
    return Matrix(_finish(summed, eps), a.n_rows, b.n_cols)


def tile_side(m: int, n: int, p: int, groups: int = 1) -> int:
    """Tile side for ``groups`` blocks per dimension, capped at :data:`TILE_MAX`."""
    if groups < 1:
        raise ValueError(f"groups must be a positive integer, got {groups}")
    side = max(1, min(m // groups, n // groups, p // groups))
    return min(side, TILE_MAX)


_TILE_PAIR = T.StructType(
    [
        T.StructField("I", T.LongType()),
        T.StructField("J", T.LongType()),
        T.StructField("ai", T.ArrayType(T.IntegerType())),
        T.StructField("ak", T.ArrayType(T.IntegerType())),
        T.StructField("ax", T.ArrayType(T.DoubleType())),
        T.StructField("bk", T.ArrayType(T.IntegerType())),
        T.StructField("bj", T.ArrayType(T.IntegerType())),
        T.StructField("by", T.ArrayType(T.DoubleType())),
    ]
)


def _tile_kernel(side: int, dtype):
    """Multiply pairs of tiles with batched matmuls of about 96 MiB of dense tiles."""
    step = max(1, (1 << 22) // (side * side))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (whole[at : at + step] for whole in batches for at in range(0, len(whole), step)):
            n = len(pdf)
            ta = np.zeros((n, side, side), dtype=dtype)
            tb = np.zeros((n, side, side), dtype=dtype)
            for tiles, (ri, ci, vi) in ((ta, ("ai", "ak", "ax")), (tb, ("bk", "bj", "by"))):
                lens = pdf[ri].map(len).to_numpy()
                owner = np.repeat(np.arange(n), lens)
                if owner.size:
                    tiles[owner, np.concatenate(pdf[ri].to_numpy()), np.concatenate(pdf[ci].to_numpy())] = (
                        np.concatenate(pdf[vi].to_numpy())
                    )
            c = np.matmul(ta, tb)
            p, r, q = np.nonzero(c)
            yield pd.DataFrame(
                {
                    "i": pdf["I"].to_numpy()[p] * side + r,
                    "j": pdf["J"].to_numpy()[p] * side + q,
                    "value": c[p, r, q].astype(np.float64),
                }
            )

    return run


def multiply_blocked(
    a: Matrix,
    b: Matrix,
    groups: int = 1,
    block_size: int | None = None,
    eps: float = EPS,
) -> Matrix:
    """Product over square tiles, for dense operands.

    Each operand is cut into tiles of side ``block_size`` (by default from
    ``groups``, see :func:`tile_side`); edge tiles are kept, so the result is
    the full product whatever the side. A tile is at most ``TILE_MAX**2``
    cells, so no group grows with the data. Tiles meet in a join on the
    inner tile index, NumPy multiplies each pair of dense tiles in a Python
    worker, and the partial tiles are summed per cell by Spark.
    """
    _check_inner(a, b)
    side = int(block_size) if block_size else tile_side(a.n_rows, a.n_cols, b.n_cols, groups)
    side = max(1, min(side, TILE_MAX))
    result = _blocked(a, b, side, np.float64)
    return Matrix(drop_zeros(result, eps), a.n_rows, b.n_cols)


def _blocked(a: Matrix, b: Matrix, side: int, dtype) -> DataFrame:
    s = F.lit(side)
    ta = (
        a.cells.select(
            F.floor(F.col("i") / s).cast("long").alias("I"),
            F.floor(F.col("j") / s).cast("long").alias("K"),
            F.pmod("i", s).cast("int").alias("li"),
            F.pmod("j", s).cast("int").alias("lk"),
            "value",
        )
        .groupBy("I", "K")
        .agg(
            F.collect_list("li").alias("ai"),
            F.collect_list("lk").alias("ak"),
            F.collect_list("value").alias("ax"),
        )
    )
    tb = (
        b.cells.select(
            F.floor(F.col("i") / s).cast("long").alias("K"),
            F.floor(F.col("j") / s).cast("long").alias("J"),
            F.pmod("i", s).cast("int").alias("lk"),
            F.pmod("j", s).cast("int").alias("lj"),
            "value",
        )
        .groupBy("K", "J")
        .agg(
            F.collect_list("lk").alias("bk"),
            F.collect_list("lj").alias("bj"),
            F.collect_list("value").alias("by"),
        )
    )
    if b.n_rows * b.n_cols <= BROADCAST_MAX_CELLS:
        joined = ta.join(F.broadcast(tb), "K")
    else:
        tiles = math.ceil(a.n_rows / side) * math.ceil(a.n_cols / side)
        joined = salted_join(ta, tb, "K", "inner", F.col("I"), big_rows=tiles)
    pairs = joined.select("I", "J", "ai", "ak", "ax", "bk", "bj", "by")
    partial = pairs.mapInPandas(_tile_kernel(side, dtype), CELL_SCHEMA)
    return materialize(partial.groupBy("i", "j").agg(F.sum("value").alias("value")))


def chain(factors: Sequence[Matrix], eps: float = EPS) -> Matrix:
    """Product of several matrices, multiplied in the cheapest grouping.

    The grouping is chosen by the classic matrix-chain rule on the declared
    shapes; intermediate products keep every non-zero sum and the threshold
    is applied to the final result only.
    """
    ms = list(factors)
    if not ms:
        raise ValueError("chain needs at least one factor")
    for x, y in zip(ms, ms[1:]):
        _check_inner(x, y)
    dims = [ms[0].n_rows] + [m.n_cols for m in ms]
    n = len(ms)
    cost = [[0] * n for _ in range(n)]
    split = [[0] * n for _ in range(n)]
    for length in range(2, n + 1):
        for lo in range(0, n - length + 1):
            hi = lo + length - 1
            cost[lo][hi] = None
            for k in range(lo, hi):
                c = cost[lo][k] + cost[k + 1][hi] + dims[lo] * dims[k + 1] * dims[hi + 1]
                if cost[lo][hi] is None or c < cost[lo][hi]:
                    cost[lo][hi], split[lo][hi] = c, k

    def build(lo: int, hi: int) -> Matrix:
        if lo == hi:
            return ms[lo]
        k = split[lo][hi]
        left, right = build(lo, k), build(k + 1, hi)
        prod = multiply(left, right, eps=None)
        return Matrix(materialize(prod.cells), prod.n_rows, prod.n_cols)

    out = build(0, n - 1)
    return Matrix(drop_zeros(out.cells, eps), out.n_rows, out.n_cols)


def power(m: Matrix, exponent: int, eps: float = EPS) -> Matrix:
    """``m`` raised to a positive integer power by repeated squaring.

    Each intermediate power is checkpointed, which cuts the lineage and lets a
    lost executor's work be recovered from the shared folder. Powers fill up
    quickly; full ones are multiplied over tiles (see :func:`_stored_product`).
    """
    if m.n_rows != m.n_cols:
        raise ValueError("power needs a square matrix")
    if exponent < 1:
        raise ValueError("exponent must be a positive integer")
    result: Matrix | None = None
    base = m
    e = int(exponent)
    while True:
        if e & 1:
            result = base if result is None else _stored_product(result, base)
        e >>= 1
        if not e:
            break
        base = _stored_product(base, base)
    return Matrix(drop_zeros(result.cells, eps), m.n_rows, m.n_cols)


def _stored_product(a: Matrix, b: Matrix) -> Matrix:
    """Every non-zero cell of the product of two square matrices, stored.

    A join of cells makes a row for each term of every sum, and each task may
    hold a part of every output cell. Where the operands are full enough that
    tiles hold mostly cells, tiles are multiplied instead: the partial sums are
    then one for each output cell and inner tile.
    """
    filled = a.cells.count() * b.cells.count()
    if filled > DENSE_SHARE**2 * a.n_rows * a.n_cols * b.n_rows * b.n_cols:
        return Matrix(_finish(_blocked(a, b, tile_side(a.n_rows, a.n_cols, b.n_cols), np.float64), None), a.n_rows, b.n_cols)
    product = multiply(a, b, eps=None)
    return Matrix(materialize(product.cells), a.n_rows, b.n_cols)


def multiply_sampled(
    a: Matrix,
    b: Matrix,
    samples: int,
    seed: int = 0,
    eps: float = EPS,
) -> Matrix:
    """Unbiased estimate of ``a x b`` from a sample of inner indices.

    Inner index ``k`` is kept with probability ``p_k = min(1, samples * w_k /
    sum(w))``, where ``w_k = ||a[:, k]|| * ||b[k, :]||`` (norm-proportional
    sampling), and its terms are divided by ``p_k``; the expectation of every
    cell is the exact product. The choice of ``k`` is a hash of ``(k, seed)``,
    so a run is repeatable.
    """
    _check_inner(a, b)
    na = a.cells.groupBy(F.col("j").alias("k")).agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("na"))
    nb = b.cells.groupBy(F.col("i").alias("k")).agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("nb"))
    w = materialize(na.join(nb, "k").select("k", (F.col("na") * F.col("nb")).alias("w")))
    total = w.agg(F.sum("w")).first()[0] or 0.0
    if total <= 0:
        return Matrix(empty(a.cells.sparkSession, a.n_rows, b.n_cols).cells, a.n_rows, b.n_cols)
    p = F.least(F.lit(1.0), F.lit(float(samples)) * F.col("w") / F.lit(total))
    u = (F.xxhash64(F.col("k"), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    keep = w.select("k", p.alias("p"), u.alias("u")).where(F.col("u") < F.col("p"))
    left = a.cells.select("i", F.col("j").alias("k"), F.col("value").alias("x")).join(keep.select("k", "p"), "k")
    left = left.select("i", "k", (F.col("x") / F.col("p")).alias("x"))
    right = b.cells.select(F.col("i").alias("k"), "j", F.col("value").alias("y"))
    joined = join_inner(left, right, BROADCAST_MAX_CELLS)
    summed = joined.groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("value"))
    return Matrix(drop_zeros(summed, eps), a.n_rows, b.n_cols)


def sort_cells(m: Matrix, num_files: int | None = None) -> DataFrame:
    """Cells ordered numerically by row, then column.

    With ``num_files`` the order holds within each of that many ascending
    range partitions (the layout of sorted output files).
    """
    if num_files is None:
        return m.cells.orderBy("i", "j")
    return m.cells.repartitionByRange(int(num_files), "i", "j").sortWithinPartitions("i", "j")


def split_by_tag(entries: DataFrame, tags: str = "ABC") -> tuple[DataFrame, DataFrame]:
    """Entries labelled ``left``/``right`` by their exact tag, and the rest.

    Returns ``(sides, unknown)``: ``sides`` has ``side, i, j, value``;
    ``unknown`` holds the entries whose tag is neither the left nor the right
    letter of ``tags``.
    """
    if len(tags) != 3 or tags[0] == tags[1]:
        raise ValueError(f"tags must be three letters with distinct left and right: {tags!r}")
    side = F.when(F.col("tag") == tags[0], F.lit("left")).when(F.col("tag") == tags[1], F.lit("right"))
    labelled = entries.withColumn("side", side)
    return (
        labelled.where(F.col("side").isNotNull()).select("side", "i", "j", "value"),
        labelled.where(F.col("side").isNull()).drop("side"),
    )


def union_cells(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
