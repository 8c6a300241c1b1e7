"""Ranked lexical search that scores every distinct bag of words once.

A document's terms are its runs of letters, digits and characters beyond ASCII,
with A-Z lower-cased. Of each document only the counts of terms that some item
holds are kept. Documents with equal counts and equal length norm form a class:
they are found by a hash and told apart by the counts themselves. A class is
scored once for all items, and the best classes are then expanded into their
documents in ascending id.

With N documents that hold a term, L terms in all of them, n terms in a document
and df documents holding a term, a term weighs ``floor(1000 ln((2N+2)/(2df+1)))``,
a document's norm m is ``50 + 50 n N div L``, and a document scores
``weight * (10^9 tf div (1000 tf + 20 m))`` for each distinct term of an item.

Items are answered in blocks, so the terms sent to tasks stay below a size that
does not depend on the number of items. Items with one id are one item with the
terms of all their texts. Null texts have no terms; every row of ``docs`` counts
as a document, and rows without an id come last among equal scores. Documents
and items without a common term appear nowhere, so an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.llm.texts import Words, map_texts
from tickgrid.session import write_once

#: Text of the items answered together, in bytes.
ITEM_BYTES = 4 << 20
#: Scores of classes and items held at once by a task.
BLOCK_SCORES = 1 << 20
#: ASCII bytes as they stand in terms; all others part them.
TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
#: Stands for a missing id, after all others.
NO_ID = np.iinfo(np.int64).max


def terms(texts: pa.Array) -> Words:
    """The terms of a batch of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return Words(texts)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b""
    return Words(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(held.translate(TERM_BYTES))
    ))


def count_terms(docs: DataFrame, id: str, text: str, vocabulary: pa.Array) -> DataFrame:
    """Each document's ``n`` terms and its ``bag``: pairs of a vocabulary place and a count, as 32-bit numbers."""
    size = max(len(vocabulary), 1)

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = terms(batch.column("text"))
            place = pc.fill_null(pc.index_in(found.distinct, vocabulary.cast(found.distinct.type)), -1)
            place = place.to_numpy(zero_copy_only=False).astype(np.int64)[found.codes]
            known = place >= 0
            cells, counts = np.unique(found.owner[known] * size + place[known], return_counts=True)
            pairs = np.stack([cells % size, counts], axis=1).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(np.bincount(cells // size, minlength=batch.num_rows))]) * 8
            bags = pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(pairs.tobytes())]
            )
            return pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.per_row().astype(np.int64)), bags], ["id", "n", "bag"]
            )

        return step

    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    return map_texts(rows, "text", make, "id long, n long, bag binary")


def pairs_of(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, vocabulary place and count of every pair in an array of bags."""
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    pairs = np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def document_counts(bags: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each term of the vocabulary."""

    def run(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(pairs_of(batch.column("bag"))[1], minlength=size)
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held[places])], ["place", "held"])

    counted = bags.select("bag").mapInArrow(run, "place long, held long").groupBy("place").agg(F.sum("held").alias("held"))
    out = np.zeros(size, np.int64)
    for place, held in counted.collect():  # one row for each term of the items
        out[place] = held
    return out


class Best:
    """The ``k`` best classes of each item so far, by score, then by least document id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.score = self.first = np.empty(0, np.int64)
        self.classes = np.empty((0, 2), object)

    def add(self, scores: np.ndarray, first: np.ndarray, norms: np.ndarray, bags: pa.Array) -> None:
        """Take in a block of classes: a row of ``scores`` for each class, a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        used, place = np.unique(row, return_inverse=True)
        new = np.empty((len(used), 2), object)
        new[:, 0], new[:, 1] = norms[used].tolist(), bags.take(pa.array(used)).to_pylist()
        item, score = np.concatenate([self.item, item]), np.concatenate([self.score, scores[row, item]])
        first = np.concatenate([self.first, first[row]])
        order = np.lexsort([first, -score, item])
        starts = np.searchsorted(item[order], np.arange(len(self.least)))
        order = order[np.arange(len(order)) - starts[item[order]] < self.k]
        self.item, self.score, self.first = item[order], score[order], first[order]
        self.classes = np.concatenate([self.classes, new[place]])[order]
        full = np.bincount(self.item, minlength=len(self.least)) == self.k
        last = np.searchsorted(self.item, np.flatnonzero(full), side="right") - 1
        self.least[full] = self.score[last]


def score_classes(
    classes: DataFrame, weights: np.ndarray, places: np.ndarray, items: np.ndarray, n_items: int, k: int
) -> DataFrame:
    """The ``k`` best classes of each item in every task's share of ``classes``.

    ``places`` and ``items`` hold one entry for each distinct term of an item, in
    order of the term's place in the vocabulary.
    """
    starts = np.searchsorted(places, np.arange(len(weights) + 1))
    holders = np.diff(starts)

    def scores(row: np.ndarray, place: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        parts = weights[place] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
        many = holders[place]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        out = np.zeros(len(m) * n_items, np.int64)
        np.add.at(out, np.repeat(row, many) * n_items + items[np.repeat(starts[place], many) + within], np.repeat(parts, many))
        return out.reshape(len(m), n_items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = Best(n_items, k), max(1, BLOCK_SCORES // n_items)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                m = part.column("m").to_numpy()
                first = pc.fill_null(part.column("first"), NO_ID).to_numpy(zero_copy_only=False)
                best.add(scores(*pairs_of(part.column("bag")), m), first, m, part.column("bag"))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(best.item), pa.array(best.score), pa.array(best.first),
                pa.array(best.classes[:, 0], pa.int64()), pa.array(best.classes[:, 1], pa.binary()),
            ],
            ["item", "score", "first", "m", "bag"],
        )

    return classes.select("m", "bag", "first").mapInArrow(run, "item long, score long, first long, m long, bag binary")


def top_documents(
    docs: DataFrame, items: DataFrame, k: int = 50,
    id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), id, score.

    Ids of documents are whole numbers. Equal scores rank by ascending id.
    """
    spark = docs.sparkSession
    whole = items.groupBy(F.col(item_id).alias("item_id")).agg(
        F.concat_ws("\n", F.sort_array(F.collect_set(item_text))).alias("text")
    )
    size = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    out = None
    for block in range(blocks):
        asked = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        found = answer_block(docs, asked, k, id, text).join(
            F.broadcast(spark.createDataFrame(
                asked.select(["item_id"]).append_column("item", pa.array(np.arange(asked.num_rows)))
            )), "item",
        ).select("item_id", "rank", F.col("id").alias(id), "score")
        out = found if out is None else out.unionByName(found)
    return out


def answer_block(docs: DataFrame, asked: pa.Table, k: int, id: str, text: str) -> DataFrame:
    """The best documents of a bounded number of items, which are named by their place in ``asked``."""
    texts = asked.column("text")
    words = terms(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()))
    vocabulary = words.distinct
    cells = np.unique(words.codes * max(asked.num_rows, 1) + words.owner)
    places, holders = cells // max(asked.num_rows, 1), cells % max(asked.num_rows, 1)

    bags = write_once(count_terms(docs, id, text, vocabulary))
    total = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_terms = total[0], total[1] or 0
    held = document_counts(bags, len(vocabulary))
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    norm = F.lit(50) + F.expr(f"(50 * n * {n_docs}L) div {max(n_terms, 1)}L")
    key = ["hash", "m", "bag"]
    rows = bags.where(F.octet_length("bag") > 0).select(
        "id", norm.cast("bigint").alias("m"), "bag"
    ).withColumn("hash", F.xxhash64("m", "bag"))
    classes = rows.groupBy(*key).agg(F.min("id").alias("first"))

    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "first", "m", "bag")
    best = score_classes(classes, weights, places, holders, max(asked.num_rows, 1), k)
    best = write_once(best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)).withColumn(
        "hash", F.xxhash64("m", "bag")
    )
    # Hashes of k classes for each of a bounded number of items; the last join compares the bags themselves.
    hashes = F.broadcast(best.select("hash").distinct())
    by_id = Window.partitionBy(*key).orderBy(F.asc_nulls_last("id"))
    members = rows.join(hashes, "hash", "left_semi").withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (
        best.select("item", "score", *key).join(members, key)
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("item", F.col("rank").cast("int").alias("rank"), "id", "score")
    )
