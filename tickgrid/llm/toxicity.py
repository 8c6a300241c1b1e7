"""Toxicity by compression distance.

Two zstandard dictionaries are learned from labelled text: one from ordinary
documents, one from the wording that sets toxic documents apart. A window (one
word, written as four-byte codes of letter triples so that its compressed
length counts the letters a dictionary does not explain) is compressed with
both. Windows that the toxic dictionary shortens by more than the calibrated
thresholds are counted, and a small logistic model turns a document's counts
into a probability.

Nulls and empty texts have no windows and get the model's score for that. Rows
are scored one by one, so repeated rows, ties and other columns do not matter.
Without both classes among the labelled rows every score is the share of toxic
labels (0 when there is no label).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.texts import Words, code_points, map_texts, slices

#: Labelled documents of each class that a fit reads at most.
MAX_PER_CLASS = 3000
#: Bytes of each dictionary; zstandard reads nearer content more cheaply.
ORDINARY_BYTES, TOXIC_BYTES = 64 << 10, 16 << 10
#: Bytes of text that a fit handles at once.
FIT_BYTES = 2 << 20
#: Shorter words hold too few letter triples to be told apart.
MIN_LETTERS = 4
#: Inflected words share their first letters; stems of these lengths are learned too.
STEMS = (4, 5, 6)
#: Bytes saved by the toxic dictionary above which a window is counted.
GAINS = (6, 9, 13, 18)
PUNCTUATION = ".,;:!?\"'()[]{}<>|*_-=/\\"
#: A score from here on predicts label 1.
TOXIC_FROM = 0.3


def wide_codes(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Each letter as four bytes that depend on it and the two letters before it in its word."""
    points, lengths = code_points(words)
    place = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.where(place >= 1, np.roll(points, 1), 0).astype(np.uint32)
    second = np.where(place >= 2, np.roll(points, 2), 0).astype(np.uint32)
    codes = points * np.uint32(2654435761) ^ before * np.uint32(2246822519) ^ second * np.uint32(3266489917)
    return codes.tobytes(), lengths


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor whose frames hold nothing but the window, with this dictionary content."""
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            3, min_match=6, strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        ),
    )


def compressed_lengths(tool: zstandard.ZstdCompressor, codes: bytes, lengths: np.ndarray) -> np.ndarray:
    """Compressed bytes of consecutive windows of ``lengths`` letters."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths) * 4
    spans = np.stack([ends - lengths * 4, lengths * 4], axis=1).astype(np.uint64)
    out = tool.multi_compress_to_buffer(zstandard.BufferWithSegments(codes, spans.tobytes()))
    return np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out))


@dataclass
class ToxicityModel:
    """Dictionaries and weights; small enough to travel with a task."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None
    prior: float

    def scorer(self):
        """The batch function of one task: an array of texts to their scores."""
        if self.weights is None:
            return lambda texts: np.full(len(texts), self.prior)
        tools = compressor(self.ordinary), compressor(self.toxic)
        return lambda texts: 1 / (1 + np.exp(-(features(texts, *tools) @ self.weights)))


def windows(distinct: pa.Array) -> pa.Array:
    """The window of each distinct word: lower case, without punctuation around it."""
    return pc.utf8_trim(pc.utf8_lower(distinct), characters=PUNCTUATION)


def features(texts: pa.Array, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """For each text: 1, and log counts of windows beyond each gain and of all windows."""
    words = Words(texts)
    coded = windows(words.distinct).dictionary_encode()
    shown = coded.indices.to_numpy(zero_copy_only=False)
    long = pc.greater_equal(pc.utf8_length(coded.dictionary), MIN_LETTERS).to_numpy(zero_copy_only=False)
    codes, lengths = wide_codes(coded.dictionary.filter(pa.array(long)))
    gain = np.zeros(len(long), np.int64)
    gain[long] = compressed_lengths(ordinary, codes, lengths) - compressed_lengths(toxic, codes, lengths)
    columns = [words.sums((gain >= g)[shown].astype(float)) for g in GAINS]
    columns.append(words.sums(long[shown].astype(float)))
    return np.stack([np.ones(len(texts)), *map(np.log1p, columns)], axis=1)


def contexts(rows: pa.RecordBatch) -> Counter:
    """How many different words each window, or window's first letters, follow; copies of one text add nothing."""
    places: dict[str, int] = {}
    pairs = [np.zeros(0, np.int64)]  # a window's place and, in the lower half, that of the one before it (0: none)
    for part in slices(rows, "_text", FIT_BYTES):
        words = Words(part.column("_text"))
        found = windows(words.distinct).to_pylist()
        shown = np.array([places.setdefault(w, len(places) + 1) for w in found], np.int64)
        if len(shown):
            seen = shown[words.codes]
            first = np.r_[True, words.owner[1:] != words.owner[:-1]]
            pairs.append(np.unique(seen << 32 | np.where(first, 0, np.roll(seen, 1))))
    counts = np.bincount(np.unique(np.concatenate(pairs)) >> 32, minlength=len(places) + 1)[1:]
    out: Counter = Counter()
    for word, n in zip(places, counts.tolist(), strict=True):
        for letters in dict.fromkeys((word, *(word[:k] for k in STEMS))):  # ordered, so that every fit is the same
            out[letters] += n
    return out


def marks(toxic: Counter, ordinary: Counter) -> list[str]:
    """Windows that toxic text holds far more often than chance allows, strongest last."""
    n, m = max(1, toxic.total()), max(1, ordinary.total())
    found = {}
    for word, k in toxic.items():
        other = ordinary[word]
        if len(word) >= MIN_LETTERS and k / n > 8 * (other + 1) / m:
            expected = (k + other) * n / (n + m)
            evidence = k * np.log(k / expected) + (other * np.log(other / (k + other - expected)) if other else 0)
            if evidence > 10:
                found[word] = (evidence, word)
    return sorted(found, key=found.get)


def content(words: list[str], limit: int) -> bytes:
    """Dictionary content: the last ``limit`` bytes of the coded words."""
    return wide_codes(pa.array(words, pa.string()))[0][-limit:]


def logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 0.1, passes: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps; each row stands for ``counts`` rows."""
    w = np.zeros(x.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (counts * (p * (1 - p) + 1e-9))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (counts * (y - p)) - ridge * w)
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
    max_per_class: int = MAX_PER_CLASS,
) -> ToxicityModel:
    """Learn from at most ``max_per_class`` labelled documents of each class, picked by hashed id.

    A document with several labels counts once, as toxic if any label says so.
    The same rows teach the dictionaries and the weights. In the weights, a row
    stands for its part of all labelled documents of its class, so that scores
    follow the classes' true shares however many labels there are.
    """
    marked = (
        labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
        .groupBy(id).agg(F.max(F.col(label).cast("int")).alias("_label"))
    )
    labelled = {r["_label"]: r["count"] for r in marked.where("_label in (0, 1)").groupBy("_label").count().collect()}
    picked = [
        marked.where(F.col("_label") == k).orderBy(F.xxhash64(id), id).limit(max_per_class) for k in (0, 1)
    ]
    rows = (
        docs.select(id, text)
        .join(F.broadcast(picked[0].unionByName(picked[1])), id)  # at most 2 * max_per_class small rows
        .groupBy(id).agg(F.first(text).alias("_text"), F.first("_label").alias("_label"))
        .select("_text", "_label", F.xxhash64(F.lit(7), id).alias("_order"))
        .toArrow().sort_by("_order").combine_chunks()
    )
    y = rows["_label"].to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(b"", b"", None, float(y.mean()) if len(y) else 0.0)
    stands_for = [max(1.0, labelled[k] / max_per_class) for k in (0, 1)]
    counts = np.where(y == 1, stands_for[1], stands_for[0])
    texts = rows.to_batches()[0]
    ordinary, toxic = (contexts(texts.filter(pa.array(y == k))) for k in (0, 1))
    common = [w for w, _ in ordinary.most_common(ORDINARY_BYTES // 4 // MIN_LETTERS) if len(w) >= MIN_LETTERS]
    model = ToxicityModel(content(common[::-1], ORDINARY_BYTES), content(marks(toxic, ordinary), TOXIC_BYTES), None, 0.0)
    if model.toxic:
        tools = compressor(model.ordinary), compressor(model.toxic)
        parts = [features(part.column("_text"), *tools) for part in slices(texts, "_text", FIT_BYTES)]
        model.weights = logistic(np.concatenate(parts), y, counts)
    else:
        model.prior = float(np.average(y, weights=counts))
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) of every row: the probability that a reader labels its text toxic."""

    def make():
        score = model.scorer()
        return lambda b: pa.RecordBatch.from_arrays([b.column(0), pa.array(score(b.column(1)))], ["id", "score"])

    kind = docs.schema[id].dataType.simpleString()
    out = map_texts(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", make, f"id {kind}, score double")
    return out.withColumnRenamed("id", id)


def keep_clean(docs: DataFrame, model: ToxicityModel, text: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``toxic_from``."""

    def make():
        score = model.scorer()
        return lambda b: b.filter(pa.array(score(b.column(text)) < toxic_from))

    return map_texts(docs, text, make, docs.schema)
