"""Byte-pair encoding and decoding with an index of pair occurrences.

A task encodes the distinct words of a batch together. Every pair of
neighbouring symbols is listed under its merge rank with all places where it
occurs; ranks are taken in ascending order, each merges all its places in one
step, and only the lists of the pairs next to a merge change. A merge that
makes a pair of a lower rank brings that rank back, so each word sees the same
order as if it were encoded alone.

The vocabulary file (the tokenizers library's JSON with a BPE model, a split
pattern, byte-level symbols and word ends) is passed as text: its size is that
of a vocabulary, not of the data. Null texts are encoded as empty ones and have
no ids. Every row is encoded alone, so repeated rows and other columns do not
matter.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.texts import Words, map_texts


#: Marks that often close a word; the pattern keeps a run of them as one piece.
CLOSING = ".,;:"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class PairIndexBpe:
    """Encodes arrays of words; built once in each task."""

    def __init__(self, spec: str):
        d = json.loads(spec)
        model, added = d["model"], d["added_tokens"]
        vocab = model["vocab"] | {t["content"]: t["id"] for t in added}
        self.special = {t["content"]: t["id"] for t in added}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if added else None
        self.pattern = regex.compile(
            next(p["pattern"]["Regex"] for p in d["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        )
        strings = [""] * (max(vocab.values()) + 1)
        for token, k in vocab.items():
            strings[k] = token
        self.strings = pa.array(strings)
        self.numbers = pa.array([str(k) for k in range(len(strings))])
        end = model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.final = np.array([vocab[c + end] for c in byte_characters()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right = (np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        pairs = self.left << 32 | self.right
        self.by_pair = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.by_pair]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where the vocabulary has no such merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.by_pair[at], -1)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to consecutive runs of symbols; returns ids and their number in each run."""
        n = len(symbols)
        ends = np.cumsum(lengths)
        sym = np.r_[symbols, -1]  # the slot at n ends every run
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[ends - lengths] = n, n
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(left: np.ndarray) -> None:
            """List the pairs that begin at these places under their ranks."""
            ranks = self.ranks(sym[left], sym[after[left]])
            found = ranks >= 0
            if not found.any():
                return
            left, ranks = left[found], ranks[found]
            if len(ranks) > 1:
                order = np.argsort(ranks, kind="stable")
                left, ranks = left[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist(), len(left)]
            for a, b, rank in zip(starts, starts[1:], ranks[starts[:-1]].tolist(), strict=False):
                if rank in places:
                    places[rank].append(left[a:b])
                else:
                    places[rank] = [left[a:b]]
                    heapq.heappush(active, rank)

        index(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            at = np.concatenate(places.pop(rank))
            a, b = self.left[rank], self.right[rank]
            at = at[(sym[at] == a) & (sym[after[at]] == b)]
            if len(at) > 1:
                at = np.unique(at)
                if a == b:  # of overlapping pairs in a row of equal symbols, every second one merges
                    begins = np.r_[True, after[at[:-1]] != at[1:]]
                    place = np.arange(len(at))
                    at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            sym[at], sym[gone] = self.made[rank], -2
            after[at], before[following] = following, at
            earlier = before[at]
            index(np.concatenate([earlier[earlier < n], at[following < n]]))
        alive = sym[:n] >= 0
        kept = np.r_[0, np.cumsum(alive)]
        return sym[:n][alive], kept[ends] - kept[ends - lengths]

    def pieces(self, word: str) -> list[str]:
        """Split one word by the pattern; special tokens stay whole."""
        if self.special_split and self.special_split.search(word):
            parts = [p for p in self.special_split.split(word) if p]
            return [x for p in parts for x in ([p] if p in self.special else self.pieces(p))]
        return self.pattern.findall(normal(word))

    def split(self, words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all words in a row, and the number of pieces of each word.

        Most words are letters, or letters and a closing mark: these are cut
        without running the pattern.
        """
        raw = words.to_pylist()
        lower = pa.array(normal("\n".join(raw)).split("\n"), pa.string()) if raw else words
        core = pc.utf8_rtrim(lower, characters=CLOSING)
        plain = pc.utf8_is_alpha(core).to_numpy(zero_copy_only=False)
        whole, kept = (pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (lower, core))
        tail = np.where(plain, whole - kept, 0)
        other = {k: self.pieces(raw[k]) for k in np.flatnonzero(~plain).tolist()}
        count = plain.astype(np.int64) + (tail > 0)
        count[list(other)] = list(map(len, other.values()))
        start = np.cumsum(count) - count
        data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)
        ends = np.cumsum(whole)
        tails = gather_spans(data, ends - tail, tail)
        shown = tail > 0
        offsets = np.r_[0, np.cumsum(tail[shown])].astype(np.int32)
        closing = pa.StringArray.from_buffers(int(shown.sum()), pa.py_buffer(offsets), pa.py_buffer(tails))
        rest = pa.array([x for p in other.values() for x in p], pa.string())
        coded = pa.concat_arrays([core.filter(pa.array(plain)), closing, rest]).dictionary_encode()
        at = np.concatenate([
            start[plain], start[shown] + 1,
            gather_spans(np.arange(count.sum()), start[list(other)], count[list(other)]) if other else start[:0],
        ])
        codes = np.zeros(len(at), np.int32)
        codes[at] = coded.indices.to_numpy(zero_copy_only=False)
        return pa.DictionaryArray.from_arrays(pa.array(codes), coded.dictionary), count

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        pieces, per_word = self.split(words)
        texts, special = pieces.dictionary, {}
        if self.special:
            found = pc.index_in(texts, pa.array(list(self.special))).to_pylist() if len(texts) else []
            names = list(self.special.values())
            special = {k: names[f] for k, f in enumerate(found) if f is not None}
        if special:  # one symbol each
            texts = pa.array(["\0" if k in special else t for k, t in enumerate(texts.to_pylist())])
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        if not len(ends):
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: ends[-1]]
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        for k, token in special.items():
            symbols[ends[k] - 1] = token
        ids, counts = self.merge(symbols, lengths)
        codes = pieces.indices.to_numpy(zero_copy_only=False)
        total = np.r_[0, np.cumsum(counts[codes])]
        ends = np.cumsum(per_word)
        return gather(ids, counts, codes), total[ends] - total[ends - per_word]


def normal(text: str) -> str:
    """Composed, lower-case form, each character lowered by itself."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def gather_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate spans of an array."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def gather(values: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate, for each code, its run of ``counts[code]`` values."""
    return gather_spans(values, (np.cumsum(counts) - counts)[codes], counts[codes])


class Encoded:
    """The ids of a batch of texts, kept once for each distinct word."""

    def __init__(self, words: Words, ids: np.ndarray, counts: np.ndarray):
        self.words, self.ids, self.counts = words, ids, counts

    def lengths(self) -> np.ndarray:
        """Number of ids of each text."""
        return self.words.sums(self.counts.astype(float)).astype(np.int64)

    def flat(self) -> np.ndarray:
        """The ids of all texts, one after another."""
        return gather(self.ids, self.counts, self.words.codes)

    def joined(self, names: pa.Array) -> pa.Array:
        """For each text the names of its ids, joined by single spaces."""
        ends = pa.array(np.r_[0, np.cumsum(self.counts)].astype(np.int32))
        by_word = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(pa.array(self.ids))), " ")
        if not (self.counts > 0).all():
            by_word = pc.if_else(pa.array(self.counts > 0), by_word, None)
        lists = self.words.lists(by_word)
        if by_word.null_count:  # words that the pattern drops leave no space behind
            return pa.array([" ".join(x for x in row if x is not None) for row in lists.to_pylist()], pa.string())
        return pc.binary_join(lists, " ")


def map_encodings(
    docs: DataFrame, spec: str, columns: Callable[[Encoded, PairIndexBpe], list[pa.Array]], schema: str,
    id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Encode every text and return (id, the columns made from each batch's encodings)."""

    def make():
        bpe = PairIndexBpe(spec)

        def step(batch):
            words = Words(batch.column(1))
            made = columns(Encoded(words, *bpe.encode_words(words.distinct)), bpe)
            return pa.RecordBatch.from_arrays([batch.column(0), *made], names)

        return step

    kind = docs.schema[id].dataType.simpleString()
    names = ["id", *(c.split()[0] for c in schema.split(", "))]
    out = map_texts(
        docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", make, f"id {kind}, {schema}"
    )
    return out.withColumnRenamed("id", id)


def encode_documents(docs: DataFrame, spec: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids): the token ids of every text."""

    def columns(encoded: Encoded, bpe: PairIndexBpe) -> list[pa.Array]:
        ends = np.r_[0, np.cumsum(encoded.lengths())].astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(encoded.flat().astype(np.int32)))]

    return map_encodings(docs, spec, columns, "ids array<int>", id, text)


def decode_documents(encoded: DataFrame, spec: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(id, text): the vocabulary strings of each row's ids, joined by spaces; null ids give null."""
    kind = encoded.schema[id].dataType.simpleString()

    def run(batches):
        names = None
        for batch in batches:
            names = names or PairIndexBpe(spec).strings
            lists = batch.column(1)
            strings = names.take(lists.flatten())
            ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))].astype(np.int32)
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), strings), " ")
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.if_else(lists.is_valid(), text, None)], ["id", "text"])

    out = encoded.select(F.col(id).alias("id"), F.col(ids).alias("ids")).mapInArrow(run, f"id {kind}, text string")
    return out.withColumnRenamed("id", id)


def sha256(texts: pa.Array) -> pa.Array:
    """Hexadecimal SHA-256 of each string's UTF-8 bytes."""
    return pa.array([hashlib.sha256(t).hexdigest() for t in texts.cast(pa.binary()).to_pylist()], pa.string())


def encoding_digests(docs: DataFrame, spec: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of ids, and SHA-256 of its ids in decimal and of its decoded text."""

    def columns(encoded: Encoded, bpe: PairIndexBpe) -> list[pa.Array]:
        return [pa.array(encoded.lengths()), sha256(encoded.joined(bpe.numbers)), sha256(encoded.joined(bpe.strings))]

    return map_encodings(docs, spec, columns, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", id, text)
