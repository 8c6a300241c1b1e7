"""Shared helpers of the text operators: batches of bounded size, words, learning folds.

Tasks see their rows as Arrow batches. ``map_texts`` cuts these batches by the
bytes of their texts, so memory does not depend on how long documents are, and
``Words`` holds the words of one batch with every distinct word stored once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts handled at once by a task, in bytes (one longer text is a batch of its own).
BATCH_BYTES = 11 << 20


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where crc32 of ``key`` as text leaves ``fold`` when divided by ``folds``; null keys: false."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


#: Columns made by ``row_key``.
KEY = ["key1", "key2"]


def row_key(id: str, text: str) -> list[Column]:
    """Hash columns that tell rows apart by id and text, nulls included."""
    both = F.col(id), F.col(text)
    return [F.xxhash64(*both).alias(KEY[0]), F.hash(*both).alias(KEY[1])]


def slices(batch: pa.RecordBatch, text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold ``limit`` bytes at most, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    df: DataFrame,
    text: str,
    make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a batch function to all rows; ``make`` builds it once in each task."""

    def run(batches):
        step = None
        for batch in batches:
            for part in slices(batch, text, limit):
                step = step or make()
                yield step(part)
                pa.default_memory_pool().release_unused()  # a worker stays, and so would its memory

    return df.mapInArrow(run, schema)


def grouped_rows(
    df: DataFrame, key: str, make: Callable[[pa.Table], pa.Table], schema: str, least: int = 1
) -> DataFrame:
    """Apply a table function to the rows of each value of a 64-bit ``key`` with ``least`` rows or more.

    Rows are dealt and sorted by the key, so small groups cost little. The
    caller bounds the size of a group.
    """

    def run(batches):
        held: list[pa.RecordBatch] = []

        def result(parts):
            rows = pa.Table.from_batches(parts)
            return make(rows).to_batches() if rows.num_rows >= least else []

        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            if not len(keys):
                continue
            if held and held[-1].column(key)[0].as_py() != keys[0]:
                yield from result(held)
                held = []
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                held.append(batch.slice(a, b - a))
                if b < len(keys):
                    yield from result(held)
                    held = []
        if held:
            yield from result(held)

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, schema)


class Words:
    """The words of a batch of texts: runs of characters other than ASCII white space.

    ``distinct`` holds every word once, ``codes`` gives each word's place in it,
    in text order, and ``owner`` gives the row each word stands in.
    """

    def __init__(self, texts: pa.Array):
        self.rows = len(texts)
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        filled = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)
        if not filled.all():
            keep = filled[codes]
            codes, owner = (np.cumsum(filled) - 1)[codes[keep]], owner[keep]
        self.distinct = coded.dictionary.filter(pa.array(filled))
        self.codes = codes.astype(np.int64)
        self.owner = owner.astype(np.int64)

    def per_row(self) -> np.ndarray:
        """Number of words in each row."""
        return np.bincount(self.owner, minlength=self.rows)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each row's words of a value given for each distinct word."""
        if not len(self.codes):
            return np.zeros(self.rows)
        return np.bincount(self.owner, weights=values[self.codes], minlength=self.rows)

    def lists(self, values: pa.Array) -> pa.ListArray:
        """Each row's list of a value given for each distinct word."""
        ends = np.concatenate([[0], np.cumsum(self.per_row())]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), values.take(pa.array(self.codes)))


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of an array of strings in one array, and the length of each string."""
    joined = "".join(words.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
