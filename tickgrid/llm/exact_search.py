"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and
its deviation from that mean. By the Cauchy-Schwarz inequality these two bound
how much a segment can add to an inner product (which is to bound the distance
of two vectors from below). Rows that cannot be among the best of any query of a
block are ruled out by few long segments first, then by more and shorter ones, and
only the survivors' exact integer products are computed.

Queries and rows meet in blocks: every task holds some blocks of rows and gets
each block of queries once, so neither side has to fit in one task. A task returns
each query's best rows of all its blocks.

Vectors that are null, or hold a null, take no part. Vectors are compared with
those of equal length. Repeated query rows are answered once; the query's own
row is left out, equal copies of it are not. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Segments of each resolution.
RESOLUTIONS = (4, 16, 32)
QUERY_BLOCK, ROW_BLOCK = 2048, 8192
#: Queries whose scores with a block of rows are held at once.
STEP = 256
#: Below every score.
NONE = np.iinfo(np.int64).min


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations; the product of two rows bounds the vectors' inner product."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    sizes = np.diff(edges)
    sums, squares = (np.add.reduceat(x, edges[:-1], axis=1) for x in (vectors, vectors**2))
    return np.hstack([sums / np.sqrt(sizes), np.sqrt(np.maximum(squares - sums**2 / sizes, 0))])


def best_of(q: np.ndarray, ids: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each query, ordered by query, then best first; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, q))
    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
    return q[order], ids[order], keys[order], scores[order]


class BestRows:
    """Each query's ``k`` best rows of all the blocks that it was compared with so far."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.real, self.k = queries, queries.astype(float), k
        self.norms = np.sqrt((self.real**2).sum(axis=1))
        # Resolutions that cost more than half of the exact products are left out.
        self.levels = [(n, statistics(self.real, n)) for n in RESOLUTIONS if 4 * n <= queries.shape[1]]
        # The score that k rows reach, and (query place, id, key, score) of these rows.
        self.reached = np.full(len(queries), NONE)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(4))

    def add(self, ids: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> None:
        real = rows.astype(float)
        longest = np.sqrt((real**2).sum(axis=1).max())
        least = self.reached - 1 - 1e-6 * self.norms * longest
        left = np.arange(len(rows))
        for segments, known in self.levels if (self.reached > NONE).all() else ():
            bounds = statistics(real[left], segments).T
            some = np.zeros(len(left), bool)
            for at in range(0, len(known), STEP):
                some |= (known[at : at + STEP] @ bounds >= least[at : at + STEP, None]).any(axis=0)
            left = left[some]
        # Floats hold these sums of integers exactly up to the size of their mantissa.
        top = self.norms.max() * longest
        kind = np.float32 if top < 2**23 else np.float64 if top < 2**52 else np.int64
        asked, others = self.queries.astype(kind), rows[left].astype(kind).T
        new = [self.found]
        for at in range(0, len(asked) if len(left) else 0, STEP):
            scores = asked[at : at + STEP] @ others
            reached = self.reached[at : at + STEP]
            if len(left) >= self.k and (reached == NONE).any():
                reached = np.maximum(reached, np.partition(scores, len(left) - self.k, axis=1)[:, len(left) - self.k])
            q, r = np.nonzero(scores >= reached[:, None])
            new.append(best_of(q + at, ids[left[r]], keys[left[r]], scores[q, r].astype(np.int64), self.k))
        self.found = q, _, _, scores = best_of(*(np.concatenate(x) for x in zip(*new, strict=True)), self.k)
        last = np.flatnonzero(np.arange(len(q)) - np.searchsorted(q, q) == self.k - 1)
        self.reached[q[last]] = scores[last]


def blocks(df: DataFrame, size: int) -> DataFrame:
    """Rows (id, key, vector) as blocks of equal vector length; components take as few bytes as they need."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lengths = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
                for width in np.unique(lengths):
                    chosen = part.filter(pa.array(lengths == width))
                    numbers = chosen.column(0), chosen.column(1), chosen.column(2).flatten()
                    ids, keys, vectors = (x.to_numpy(zero_copy_only=False).astype("<i8") for x in numbers)
                    least = np.result_type(np.min_scalar_type(min(vectors.min(), -1)), np.min_scalar_type(-1 - max(vectors.max(), 0)))
                    packed = ids.tobytes(), keys.tobytes(), vectors.astype(least.newbyteorder("<")).tobytes()
                    yield pa.RecordBatch.from_pydict(
                        {"width": pa.array([int(width)])} | {c: [x] for c, x in zip(("ids", "keys", "vectors"), packed, strict=True)}
                    )

    return df.select("id", "key", "vector").mapInArrow(run, "width bigint, ids binary, keys binary, vectors binary")


def unpack(ids: bytes, keys: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, ...]:
    """The arrays of one block of :func:`blocks`."""
    ids, keys = np.frombuffer(ids, "<i8"), np.frombuffer(keys, "<i8")
    return ids, keys, np.frombuffer(vectors, f"<i{len(vectors) // (len(ids) * width)}").reshape(-1, width)


def compare_blocks(batches, k: int):
    """Each query's best ``k + 1`` rows of a task's blocks; the query's own row may be one of them.

    The blocks that meet one block of queries come one after another, and their best
    rows are merged here, so that the result does not grow with their number.
    """
    asked = best = None

    def result():
        q, found, keys, scores = best.found
        columns = asked[0][q], asked[1][q], found, scores, asked[1][q] == keys
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "query_key", "id", "score", "own"])

    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            block = unpack(row["query_ids"], row["query_keys"], row["query_vectors"], row["width"])
            if best is None or not np.array_equal(block[1], asked[1]):
                if best is not None:
                    yield result()
                asked, best = block, BestRows(block[2].astype(np.int64), k + 1)
            best.add(*unpack(row["ids"], row["keys"], row["vectors"], row["width"]))
    if best is not None:
        yield result()


def top_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    Both tables have columns ``id bigint, vector array<bigint>``; the queries are
    rows of the searched table. Returns (query_id, rank from 1, id, score).
    """
    valid = F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows, queries = (d.where(valid).withColumn("key", F.xxhash64("id", "vector")) for d in (rows, queries))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = (
        blocks(queries.dropDuplicates(["key"]), QUERY_BLOCK)
        .withColumnsRenamed({c: f"query_{c}" for c in ("ids", "keys", "vectors")})
        .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    )
    held = blocks(rows, ROW_BLOCK).withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int"))
    found = asked.join(held, ["task", "width"]).mapInArrow(
        lambda batches: compare_blocks(batches, k),
        "query_id bigint, query_key bigint, id bigint, score bigint, own boolean",
    )
    order = Window.partitionBy("query_key").orderBy(F.desc("score"), "id", F.desc("own"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place, owned = F.row_number().over(order), F.sum(F.col("own").cast("int")).over(so_far)
    return (
        found.withColumns({"place": place, "owned": owned})
        .where(~(F.col("own") & (F.col("owned") == 1)))
        .withColumn("rank", (F.col("place") - F.least("owned", F.lit(1))).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
