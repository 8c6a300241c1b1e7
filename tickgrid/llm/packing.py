"""Packing documents into training sequences along a space-filling curve.

Every document is encoded and its token counts are projected to a few
dimensions. The direction of that projection gives a place on a Hilbert curve,
so documents with similar wording are near each other in curve order. The rows
are range-partitioned and sorted by that order, and each task cuts its stream
of ids into sequences. What remains at the end of a task's stream goes to
sequences whose lengths are powers of two, which need no padding either.

Null and empty texts have only the end id. Ties on the curve are ordered by
document id, repeated rows are packed once each, and other columns are ignored.
An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.bpe import Encoded, PairIndexBpe, gather_spans, map_encodings
from tickgrid.session import work_path

#: Ids of a full sequence.
SEQUENCE = 2048
#: Dimensions of the projection and bits of each on the curve.
DIMENSIONS, BITS = 4, 12


def projection(vocabulary: int) -> np.ndarray:
    """For each token id a fixed random sign in each dimension."""
    return np.random.default_rng(2048).integers(0, 2, (vocabulary, DIMENSIONS)) * 2.0 - 1


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2**bits``."""
    x = points.T.astype(np.int64)
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of ever smaller cells
        for axis in x:
            inside = (axis & q) != 0
            swap = np.where(inside, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(inside, q - 1, swap)
            axis ^= swap
        q >>= 1
    for k in range(1, len(x)):  # Gray code
        x[k] ^= x[k - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


def curve_keys(encoded: Encoded, signs: np.ndarray) -> np.ndarray:
    """The place of each text on the curve, from the direction of its projected token counts."""
    ends = np.r_[0, np.cumsum(encoded.counts)]
    sums = []
    for k in range(signs.shape[1]):
        total = np.r_[0, np.cumsum(signs[encoded.ids, k])]
        sums.append(encoded.words.sums(total[ends[1:]] - total[ends[:-1]]))
    vectors = np.stack(sums, axis=1)
    norms = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    unit = vectors / np.where(norms > 0, norms, 1)
    return hilbert_keys(np.minimum((unit + 1) * (1 << (BITS - 1)), (1 << BITS) - 1).astype(np.int64))


def pieces(
    docs: pa.Array, first: np.ndarray, length: np.ndarray, total: np.ndarray, ids: np.ndarray,
    bounds: np.ndarray, sequence: int,
) -> pa.RecordBatch:
    """Cut spans of documents that lie one after another at the ends of sequences (``bounds``)."""
    begin = np.cumsum(length) - length
    starts = np.unique(np.r_[begin, bounds[:-1]])
    size = np.diff(np.r_[starts, bounds[-1]])
    span = np.searchsorted(begin, starts, side="right") - 1
    place = np.searchsorted(bounds, starts, side="right")
    offsets = np.r_[starts, bounds[-1]] * 4
    raw = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
    )
    columns = [
        docs.take(pa.array(span)), first[span] + starts - begin[span], size, raw, total[span],
        sequence + place, starts - np.r_[0, bounds][place],
    ]
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def fill_sequences(batches, size: int = SEQUENCE):
    """Cut one task's documents, in their order, into sequences of ``size`` ids."""
    sequence = TaskContext.get().partitionId() << 33
    held = None
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            texts = part.column(1)
            ids = np.frombuffer(b"".join(texts.to_pylist()), "<u2").astype(np.int64)
            length = part.column(2).to_numpy(zero_copy_only=False)
            spans = [part.column(0), np.zeros_like(length), length, length, ids]
            if held:
                spans = [pa.concat_arrays([held[0], spans[0]]), *(np.r_[a, b] for a, b in zip(held[1:], spans[1:], strict=True))]
            docs, first, length, total, ids = spans
            full = len(ids) // size * size
            if full:
                ends = np.cumsum(length)
                inside = np.minimum(length, np.maximum(0, full - (ends - length)))
                shown = inside > 0
                bounds = np.arange(size, full + 1, size)
                yield pieces(docs.filter(pa.array(shown)), first[shown], inside[shown], total[shown], ids[:full], bounds, sequence)
                sequence += len(bounds)
                left = length > inside
                spans = [docs.filter(pa.array(left)), (first + inside)[left], (length - inside)[left], total[left], ids[full:]]
            held = spans
    if held and len(held[4]):
        rest = len(held[4])
        powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        yield pieces(*held, np.cumsum(powers), sequence)


def pack_documents(
    docs: DataFrame, spec: str, id: str = "doc_id", text: str = "text", end_id: int = 1, size: int = SEQUENCE
) -> DataFrame:
    """Sequences of at most ``size`` ids from all documents, neighbours on the curve together.

    One row per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``
    (all its ids with ``end_id``), ``sequence_id`` and ``offset`` in the sequence.
    The vocabulary must have fewer than 65,536 ids.
    """
    spark = docs.sparkSession

    def columns(encoded: Encoded, bpe: PairIndexBpe) -> list[pa.Array]:
        counts = encoded.lengths()
        ends = np.cumsum(counts + 1)
        ids = np.full(ends[-1] if len(ends) else 0, end_id, "<u2")
        ids[gather_spans(np.arange(len(ids)), ends - counts - 1, counts)] = encoded.flat()
        offsets = np.r_[0, ends * 2].astype(np.int32)
        raw = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        return [pa.array(curve_keys(encoded, projection(len(bpe.strings)))), pa.array(counts + 1), raw]

    # The range partitioning reads its input twice; the written table keeps the encoding to one run.
    path = work_path(spark, "encoded")
    map_encodings(docs, spec, columns, "place bigint, n bigint, ids binary", id, text).write.parquet(path)
    encoded = spark.read.parquet(path).select(F.col(id).alias("id"), "ids", "n", "place")
    kind = docs.schema[id].dataType.simpleString()
    packed = (
        encoded.repartitionByRange("place", "id").sortWithinPartitions("place", "id").drop("place")
        .mapInArrow(
            lambda batches: fill_sequences(batches, size),
            f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
        )
    )
    return packed.withColumnRenamed("id", id)
