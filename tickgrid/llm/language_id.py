"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A letter triple is bound into one
vector by multiplying the three letters' vectors, each rotated by its place. A
text is the bundle (sum) of its triples' vectors, a language is the bundle of
its documents, and a text gets the language whose vector makes the smallest
angle with its own.

Null texts and texts without letters are ``und`` with score 0. Rows are judged
one by one; repeated rows, ties (the first language in order wins) and other
columns do not matter. Without learned languages every row is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.bpe import gather
from tickgrid.llm.texts import Words, code_points, map_texts

DIMENSIONS = 1024
#: Documents of each language that a fit reads, about.
PER_LANGUAGE = 1000
UNKNOWN = "und"
#: Documents and different triples that are counted in one matrix.
ROWS, TRIPLES = 256, 4096


def add_bundles(out: np.ndarray, bound: np.ndarray, owner: np.ndarray, found: np.ndarray) -> None:
    """Add to each text's row of ``out`` the bound vectors of its triples; ``owner`` ascends."""
    cuts = np.searchsorted(owner, np.arange(0, len(out) + ROWS, ROWS))
    for k, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if start == stop:
            continue
        rows, used, size = owner[start:stop], found[start:stop], min(ROWS, len(out) - k * ROWS)
        if (stop - start) * 64 < size * len(bound):  # few of the matrix's cells would be filled
            texts, first = np.unique(rows, return_index=True)
            out[texts] += np.add.reduceat(bound[used], first)
        else:
            cells = (rows - k * ROWS).astype(np.int64) * len(bound) + used
            counts = np.bincount(cells, minlength=size * len(bound)).reshape(size, -1)
            out[k * ROWS : k * ROWS + size] += counts.astype(np.float32) @ bound


class Profiles:
    """Turns texts into unit vectors; keeps the letters' vectors of one task."""

    def __init__(self):
        self.letters: dict[int, np.ndarray] = {}

    def letter(self, point: int) -> np.ndarray:
        """The fixed random signs of a letter (0: the edge of a word)."""
        if point not in self.letters:
            self.letters[point] = np.random.default_rng(point).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1
        return self.letters[point]

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """One unit vector for each text, all zero where it has no letter."""
        words = Words(texts)
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        points, lengths = code_points(pc.utf8_lower(words.distinct))
        if not len(points):
            return out
        known, coded = np.unique(points, return_inverse=True)
        known = np.where([chr(p).isalpha() for p in known], known, 0)
        # Each word with an edge before and after it; a triple around every letter.
        ends = np.cumsum(lengths + 2)
        padded = np.zeros(ends[-1], np.int64)
        inner = np.ones(len(padded), bool)
        inner[ends - 1] = inner[ends - lengths - 2] = False
        padded[inner] = known[coded]
        at = np.flatnonzero(padded)
        triples, codes = np.unique(padded[at - 1] << 42 | padded[at] << 21 | padded[at + 1], return_inverse=True)
        if not len(triples):
            return out
        sides = []
        for turn, shift in ((2, 42), (1, 21), (0, 0)):
            letters, where = np.unique(triples >> shift & (1 << 21) - 1, return_inverse=True)
            sides.append((np.stack([np.roll(self.letter(p), turn) for p in letters.tolist()]), where))
        per_word = np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(lengths))
        found = gather(codes.astype(np.int32), per_word, words.codes)
        owner = np.repeat(words.owner.astype(np.int32), per_word[words.codes])
        # Some triples at a time: a text without spaces may hold millions of different ones.
        part = found // TRIPLES
        if len(triples) > TRIPLES:
            order = np.argsort(part, kind="stable")
            found, owner, part = found[order], owner[order], part[order]
        cuts = np.searchsorted(part, np.arange(part[-1] + 2))
        for k, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
            chosen = slice(k * TRIPLES, (k + 1) * TRIPLES)
            bound = np.prod([stack[where[chosen]] for stack, where in sides], axis=0, dtype=np.int8).astype(np.float32)
            add_bundles(out, bound, owner[start:stop], found[start:stop] - k * TRIPLES)
        norms = np.sqrt((out**2).sum(axis=1, keepdims=True))
        return out / np.where(norms > 0, norms, 1)


def fit_languages(
    docs: DataFrame, lang: str = "lang", id: str = "doc_id", text: str = "text", per_language: int = PER_LANGUAGE
) -> dict[str, np.ndarray]:
    """Bundle about ``per_language`` documents of each language, picked by hashed id.

    Each document counts as a unit vector, however long. Rows without a
    language teach nothing. The result has one vector for each language.
    """
    named = docs.where(F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in named.groupBy(lang).count().toLocalIterator()}  # one row per language
    if not sizes:
        return {}
    share = F.create_map([F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(id), F.lit(1 << 20)) / (1 << 20)
    picked = named.where(draw < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def make():
        profiles = Profiles()

        def step(batch):
            coded = batch.column(0).dictionary_encode()
            member = coded.indices.to_numpy(zero_copy_only=False)[None] == np.arange(len(coded.dictionary))[:, None]
            sums = member.astype(np.float32) @ profiles.vectors(batch.column(1))
            return pa.RecordBatch.from_arrays(
                [coded.dictionary, pa.array(list(sums.astype(float)), pa.list_(pa.float64()))], ["lang", "vector"]
            )

        return step

    sums = (
        map_texts(picked, "text", make, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("k", "x")).groupBy("lang", "k").agg(F.sum("x").alias("x"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("k", "x")))["x"].alias("vector"))
    )
    found = {r["lang"]: np.array(r["vector"]) for r in sums.toLocalIterator()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def predict_languages(
    docs: DataFrame, languages: dict[str, np.ndarray], id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, lang_pred, score): the nearest language of every text and its cosine, 0 at least."""
    kind = docs.schema[id].dataType.simpleString()
    names = pa.array([*languages, UNKNOWN])
    prototypes = np.stack([*languages.values()]).astype(np.float32) if languages else np.zeros((0, DIMENSIONS), np.float32)

    def make():
        profiles = Profiles()

        def step(batch):
            vectors = profiles.vectors(batch.column(1))
            cosines = np.c_[vectors @ prototypes.T, np.full(len(vectors), -2.0)]
            best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            return pa.RecordBatch.from_arrays([batch.column(0), names.take(pa.array(best)), pa.array(score)], ["id", "lang_pred", "score"])

        return step

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return map_texts(rows, "text", make, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id)
