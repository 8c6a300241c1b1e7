"""Iterative linear algebra on a tall sparse matrix ``X``.

Vectors indexed by the columns of ``X`` stay distributed as DataFrames keyed
by ``j``; only scalars and ``k x k`` matrices (for a block of ``k`` vectors)
come back to the driver. Every product with ``X^T X`` is computed as ``X^T
(X v)``, two joins and two hash aggregates, so ``X^T X`` is never formed.
Each pass checkpoints its vectors, which cuts the lineage of the loop.
The ridge fit, which needs hundreds of passes, keeps vectors as arrays instead
as long as they are short enough to be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.operators.joins import join_small
from tickgrid.operators.matrix import Matrix
from tickgrid.operators.ordering import with_position
from tickgrid.session import materialize


# Longest vector sent whole to every executor; a vector's length is the
# declared dimension, so this bound is known before any data is read.
VECTOR_BROADCAST_MAX = 8_000_000


def _side(df: DataFrame, length: int) -> DataFrame:
    return F.broadcast(df) if length <= VECTOR_BROADCAST_MAX else df


def _gram_apply(x: Matrix, vec: DataFrame, cols: list[str]) -> DataFrame:
    """``X^T X V`` for the vector columns ``cols`` of ``vec(j, ...)``.

    The vectors are broadcast when their declared length allows, so the
    cells of ``X`` are never shuffled; only the per-row and per-column
    partial sums are.
    """
    xv = (
        x.cells.join(_side(vec.select(F.col("j"), *cols), x.n_cols), "j")
        .groupBy("i")
        .agg(*[F.sum(F.col("value") * F.col(c)).alias(c) for c in cols])
    )
    return (
        x.cells.join(_side(xv, x.n_rows), "i")
        .groupBy("j")
        .agg(*[F.sum(F.col("value") * F.col(c)).alias(c) for c in cols])
    )


def _dense(x: Matrix, vec: DataFrame, cols: list[str]) -> DataFrame:
    """Give every column index ``0..n_cols-1`` a row, zeros where absent."""
    spark = x.cells.sparkSession
    ids = spark.range(x.n_cols).select(F.col("id").alias("j"))
    out = ids.join(vec, "j", "left")
    return out.select("j", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def _uniform(j, salt: int):
    h = F.xxhash64(j, F.lit(salt)).bitwiseAND(F.lit((1 << 52) - 1))
    return h / F.lit(float(1 << 52)) - F.lit(0.5)


@dataclass(frozen=True)
class EigenResult:
    vector: DataFrame  # (j, v)
    value: float
    passes: int
    residual: float


def top_eigenpair(
    x: Matrix, block: int = 4, tol: float = 1e-9, max_passes: int = 10_000
) -> EigenResult:
    """Largest eigenvalue of ``X^T X`` and its unit eigenvector.

    Subspace iteration with a block of ``block`` vectors: each pass applies
    ``X^T X`` to the block and re-orthonormalises it from the ``k x k`` Gram
    matrix of the result. The top direction converges at the rate of
    ``lambda_{k+1} / lambda_1``. The eigenvector's sign makes its entry sum
    positive. The loop ends when the residual ``|X^T X v - lambda v|`` is at
    most ``tol * lambda``; if ``max_passes`` do not reach that, it raises
    ArithmeticError.
    """
    n = x.n_cols
    k = max(1, min(block, n))
    cols = [f"v{c}" for c in range(k)]
    spark = x.cells.sparkSession
    if n == 0:
        empty = spark.createDataFrame([], "j bigint, v double")
        return EigenResult(empty, 0.0, 0, 0.0)
    x = Matrix(materialize(x.cells.select("i", "j", "value")), x.n_rows, x.n_cols)
    v = materialize(
        spark.range(n).select(F.col("id").alias("j"), *[_uniform(F.col("id"), c + 1).alias(c_) for c, c_ in enumerate(cols)])
    )
    v = _orthonormal(v, cols)
    passes = 0
    while True:
        if passes == max_passes:
            raise ArithmeticError(f"no eigenvector within {tol} after {passes} passes")
        passes += 1
        w = materialize(_dense(x, _gram_apply(x, v, cols), cols))
        pair = w.select("j", F.col(cols[0]).alias("g")).join(v.select("j", F.col(cols[0]).alias("v")), "j")
        lam = float(pair.agg(F.sum(F.col("g") * F.col("v"))).first()[0] or 0.0)
        off = F.col("g") - F.lit(lam) * F.col("v")
        if float(pair.agg(F.sum(off * off)).first()[0] or 0.0) <= (tol * lam) ** 2:
            break
        g = _gram(w, cols)
        s, u = np.linalg.eigh(g)
        order = np.argsort(s)[::-1]
        s, u = s[order], u[:, order]
        v = _combine(w, cols, u, s)
    top = v.select("j", F.col(cols[0]).alias("v"))
    total = top.agg(F.sum("v")).first()[0] or 0.0
    if total < 0:
        top = top.select("j", (-F.col("v")).alias("v"))
    top = materialize(top)
    gv = _gram_apply(x, top.select("j", F.col("v").alias("g")), ["g"])
    both = top.join(gv, "j", "left").select("j", "v", F.coalesce("g", F.lit(0.0)).alias("g"))
    stats = both.agg(F.sum(F.col("v") * F.col("g")), F.sum(F.col("g") * F.col("g"))).first()
    rayleigh = float(stats[0] or 0.0)
    resid2 = max(float(stats[1] or 0.0) - rayleigh * rayleigh, 0.0)
    return EigenResult(top, rayleigh, passes, float(np.sqrt(resid2)))


def _gram(w: DataFrame, cols: list[str]) -> np.ndarray:
    k = len(cols)
    exprs = [F.sum(F.col(cols[a]) * F.col(cols[b])) for a in range(k) for b in range(a, k)]
    vals = w.agg(*exprs).first()
    g = np.zeros((k, k))
    n = 0
    for a in range(k):
        for b in range(a, k):
            g[a, b] = g[b, a] = float(vals[n] or 0.0)
            n += 1
    return g


def _combine(w: DataFrame, cols: list[str], u: np.ndarray, s: np.ndarray) -> DataFrame:
    """``W U diag(1 / sqrt(s))``: an orthonormal basis of the block's span."""
    k = len(cols)
    out = []
    for c in range(k):
        scale = 1.0 / np.sqrt(s[c]) if s[c] > 1e-300 else 0.0
        expr = sum((F.col(cols[a]) * F.lit(float(u[a, c] * scale)) for a in range(k)), F.lit(0.0))
        out.append(expr.alias(cols[c]))
    return w.select("j", *out)


def _orthonormal(v: DataFrame, cols: list[str]) -> DataFrame:
    g = _gram(v, cols)
    s, u = np.linalg.eigh(g)
    order = np.argsort(s)[::-1]
    return materialize(_combine(v, cols, u[:, order], s[order]))


@dataclass(frozen=True)
class RidgeResult:
    weights: DataFrame  # (j, w)
    objective: float
    passes: int


# Cells of one block of rows; a row is never split.
BLOCK_CELLS = 1_000_000
# Numbers that the tasks of a pass may return without being added up on executors first.
DIRECT_SUM_MAX = 4_000_000


def _row_blocks(x: Matrix):
    """``X`` as an RDD of blocks of whole rows: (row places, column places, values, columns)."""

    def pack(i, j, value):
        columns, places = np.unique(j, return_inverse=True)
        return np.unique(i, return_inverse=True)[1].astype("i4"), places.astype("i4"), value, columns

    def run(rows):
        held, size = [], 0
        for row in rows:
            if size >= BLOCK_CELLS and row[0] != held[-1][0][-1]:
                yield pack(*(np.concatenate(c) for c in zip(*held, strict=True)))
                held, size = [], 0
            i, j, value = (np.frombuffer(c, t) for c, t in zip(row[1:], ("<i8", "<i8", "<f8"), strict=True))
            held.append((i, j, value))
            size += len(i)
        if held:
            yield pack(*(np.concatenate(c) for c in zip(*held, strict=True)))

    def by_row(batches):
        """Pieces of one or more whole rows, or of a part of one long row."""
        for batch in batches:
            i = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(i)) + 1)[[0, -1]], len(i)] if len(i) and i[0] != i[-1] else [0, len(i)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    part = [c.to_numpy()[a:b] for c in batch.columns]
                    yield pa.RecordBatch.from_pydict(
                        {"first": [int(part[0][0])]} | {n: [c.tobytes()] for n, c in zip(("i", "j", "value"), part, strict=True)}
                    )

    sorted_cells = x.cells.repartition("i").sortWithinPartitions("i", "j").select("i", "j", "value")
    return sorted_cells.mapInArrow(by_row, "first bigint, i binary, j binary, value binary").rdd.mapPartitions(run)


def _gram_of_blocks(blocks, v: np.ndarray) -> np.ndarray:
    """``X^T X v`` in one job; tasks add up their blocks before results are merged."""
    sent = blocks.context.broadcast(v)

    def run(parts):
        total = np.zeros(len(sent.value))
        for i, j, value, columns in parts:
            rows = np.bincount(i, value * sent.value[columns][j])
            total[columns] += np.bincount(j, value * rows[i])
        yield total

    try:
        parts = blocks.mapPartitions(run)
        few = blocks.getNumPartitions() * len(v) <= DIRECT_SUM_MAX
        return parts.reduce(np.add) if few else parts.treeReduce(np.add)
    finally:
        sent.unpersist()


def _as_rows(spark, values: np.ndarray, index: str, name: str) -> DataFrame:
    """An array as rows ``(index, name)``, made by the tasks from a broadcast."""
    sent = spark.sparkContext.broadcast(values)

    def look_up(batches):
        for batch in batches:
            at = batch.column(0)
            yield pa.RecordBatch.from_arrays([at, pa.array(sent.value[at.to_numpy()])], [index, name])

    return spark.range(len(values)).mapInArrow(look_up, f"{index} bigint, {name} double")


def _step(gamma: float, delta: float, before: tuple[float, float] | None) -> tuple[float, float]:
    """``alpha, beta`` of a conjugate-gradient pass from its scalars and the last ``gamma, alpha``."""
    if before is None:
        return gamma / delta, 0.0
    beta = gamma / before[0]
    return gamma / (delta - beta * gamma / before[1]), beta


def _solve_in_blocks(x: Matrix, b: DataFrame, ridge: float, rel_tol: float, max_passes: int) -> tuple[DataFrame, int]:
    """The weights ``(j, w)`` and the number of passes, with vectors as arrays."""
    w, r, p, s = np.zeros((4, x.n_cols))
    known = b.toArrow()
    r[known["j"].to_numpy()] = known["b"].to_numpy()
    blocks = _row_blocks(x).persist(StorageLevel.MEMORY_AND_DISK)
    passes, before = 0, None
    try:
        while True:
            if passes > 0 and np.sqrt(r @ r) / ridge <= rel_tol * np.abs(w).max():
                break
            gamma = float(r @ r)
            if gamma == 0.0:
                break
            ar = _gram_of_blocks(blocks, r) + ridge * r
            delta = float(r @ ar)
            if delta <= 0.0:
                break
            if passes == max_passes:
                raise ArithmeticError(f"no minimum within {rel_tol} after {passes} passes")
            passes += 1
            alpha, beta = _step(gamma, delta, before)
            before = gamma, alpha
            p, s = r + beta * p, ar + beta * s
            w, r = w + alpha * p, r - alpha * s
    finally:
        blocks.unpersist()
    return materialize(_as_rows(x.cells.sparkSession, w, "j", "w")), passes


def _solve_for_rows(
    x: Matrix, rows: DataFrame, labels: DataFrame, ridge: float, rel_tol: float, max_passes: int
) -> tuple[DataFrame, int] | None:
    """The same with one unknown ``u`` for each row that holds cells, numbered by ``rows(i, place)``.

    ``w = X^T u`` where ``(X X^T + ridge I) u = y``. Dividing by the diagonal evens out
    rows of unlike length, so far fewer passes are needed. An error in ``u`` with
    residual ``r`` moves ``w`` by at most ``||r|| / (2 sqrt(ridge))``. None if ``w`` is so
    small beside ``u`` that rounding hides it.
    """
    spark = x.cells.sparkSession
    placed = materialize(join_small(x.cells, rows, "i").select("place", "j", "value"))
    held = rows.count()
    y, scale = np.zeros(held), np.full(held, ridge)
    known = join_small(labels, rows, "i").select("place", "y").toArrow()
    y[known["place"].to_numpy()] = known["y"].to_numpy()
    squares = placed.groupBy("place").agg(F.sum(F.col("value") ** 2).alias("square")).toArrow()
    scale[squares["place"].to_numpy()] += squares["square"].to_numpy()

    def weights(u: np.ndarray) -> DataFrame:
        sums = placed.join(_side(_as_rows(spark, u, "place", "u"), held), "place").groupBy("j").agg(
            F.sum(F.col("value") * F.col("u")).alias("w")
        )
        return materialize(_dense(x, sums, ["w"]))

    turned = Matrix(placed.select(F.col("j").alias("i"), F.col("place").alias("j"), "value"), x.n_cols, held)
    blocks = _row_blocks(turned).persist(StorageLevel.MEMORY_AND_DISK)
    u, p, s = np.zeros((3, held))
    r = y.copy()
    passes, before, greatest = 0, None, np.inf
    try:
        while True:
            error = np.sqrt(r @ r) / (2 * np.sqrt(ridge))
            # |w|, known without a pass, is never less than the greatest |w_j|.
            length = np.sqrt(max(u @ (y - r) - ridge * (u @ u), 0.0))
            if error <= rel_tol * min(length, greatest):
                w = weights(u)
                passes += 1
                greatest = float(w.agg(F.max(F.abs("w"))).first()[0])
                if error <= rel_tol * greatest:
                    return w, passes
            if r @ r <= 1e-26 * (y @ y):
                return None
            if passes >= max_passes:
                raise ArithmeticError(f"no minimum within {rel_tol} after {passes} passes")
            passes += 1
            z = r / scale
            az = _gram_of_blocks(blocks, z) + ridge * z
            gamma = float(r @ z)
            alpha, beta = _step(gamma, float(z @ az), before)
            before = gamma, alpha
            p, s = z + beta * p, az + beta * s
            u, r = u + alpha * p, r - alpha * s
    finally:
        blocks.unpersist()


def _solve_by_joins(x: Matrix, b: DataFrame, ridge: float, rel_tol: float, max_passes: int) -> tuple[DataFrame, int]:
    """The same with distributed vectors, for those too long to be broadcast."""
    ids = x.cells.sparkSession.range(x.n_cols).select(F.col("id").alias("j"))
    zero = F.lit(0.0)
    # State per column index: w (solution), r (residual), p (direction),
    # s (the system applied to p).
    st = ids.join(b, "j", "left").select(
        "j", zero.alias("w"), F.coalesce("b", zero).alias("r"), zero.alias("p"), zero.alias("s")
    )
    passes = 0
    before = None
    while True:
        ar = _gram_apply(x, st.select("j", "r"), ["r"]).select("j", F.col("r").alias("ar"))
        cur = materialize(
            st.join(ar, "j", "left").withColumn(
                "ar", F.coalesce("ar", zero) + F.lit(ridge) * F.col("r")
            )
        )
        gamma, delta, wmax = cur.agg(
            F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("ar")), F.max(F.abs("w"))
        ).first()
        gamma, delta, wmax = float(gamma or 0.0), float(delta or 0.0), float(wmax or 0.0)
        if passes > 0 and np.sqrt(gamma) / ridge <= rel_tol * wmax:
            st = cur
            break
        if gamma == 0.0 or delta <= 0.0:
            st = cur
            break
        if passes == max_passes:
            raise ArithmeticError(f"no minimum within {rel_tol} after {passes} passes")
        passes += 1
        alpha, beta = _step(gamma, delta, before)
        before = gamma, alpha
        p = F.col("r") + F.lit(beta) * F.col("p")
        s_ = F.col("ar") + F.lit(beta) * F.col("s")
        st = cur.select("j", "w", "r", p.alias("p"), s_.alias("s")).select(
            "j",
            (F.col("w") + F.lit(alpha) * F.col("p")).alias("w"),
            (F.col("r") - F.lit(alpha) * F.col("s")).alias("r"),
            "p",
            "s",
        )
    return materialize(st.select("j", "w")), passes


def ridge_least_squares(
    x: Matrix, y: Matrix, ridge: float = 1.0, rel_tol: float = 1e-7, max_passes: int = 5000
) -> RidgeResult:
    """Minimise ``||X w - y||^2 + ridge * ||w||^2`` by conjugate gradients.

    CG on the normal equations ``(X^T X + ridge I) w = X^T y``, in the
    Chronopoulos-Gear form: each pass is one product with ``X^T X + ridge I``.
    Vectors short enough to be broadcast are kept as arrays, and a pass is one
    job over cached blocks of rows; longer ones stay distributed, with a
    checkpointed product and one fused aggregate a pass. If fewer rows than
    columns hold cells, the unknowns are those rows' (see
    :func:`_solve_for_rows`). Every
    eigenvalue of the system is at least ``ridge``, so the error of ``w`` is
    at most ``||r|| / ridge``; the loop stops once that bound is below
    ``rel_tol`` times the largest ``|w_j|``. ``y`` is the first column of
    ``Y``; rows without a label count as 0. Raises ArithmeticError if
    ``max_passes`` do not reach the bound.
    """
    if ridge <= 0:
        raise ValueError("ridge must be positive")
    spark = x.cells.sparkSession
    n = x.n_cols
    x = Matrix(materialize(x.cells.select("i", "j", "value")), x.n_rows, x.n_cols)
    labels = y.cells.where(F.col("j") == 0).select("i", F.col("value").alias("y"))
    filled, found = x.cells.select("i").distinct(), None
    if filled.count() < min(n, VECTOR_BROADCAST_MAX):
        rows = materialize(with_position(filled, ["i"], "place").select("i", (F.col("place") - 1).alias("place")))
        found = _solve_for_rows(x, rows, labels, float(ridge), rel_tol, max_passes)
    if found is None:
        b = x.cells.join(labels, "i").groupBy("j").agg(F.sum(F.col("value") * F.col("y")).alias("b"))
        solve = _solve_in_blocks if n <= VECTOR_BROADCAST_MAX else _solve_by_joins
        found = solve(x, b, float(ridge), rel_tol, max_passes)
    weights, passes = found
    fit = x.cells.join(weights, "j").groupBy("i").agg(F.sum(F.col("value") * F.col("w")).alias("f"))
    rows = spark.range(x.n_rows).select(F.col("id").alias("i"))
    res = rows.join(fit, "i", "left").join(labels, "i", "left").select(
        (F.coalesce("f", F.lit(0.0)) - F.coalesce("y", F.lit(0.0))).alias("e")
    )
    sq = float(res.agg(F.sum(F.col("e") * F.col("e"))).first()[0] or 0.0)
    ww = float(weights.agg(F.sum(F.col("w") * F.col("w"))).first()[0] or 0.0)
    return RidgeResult(weights, sq + ridge * ww, passes)
