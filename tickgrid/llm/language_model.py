"""Language-model scores by context-tree weighting over bytes.

A text is a sequence of words (lower-case A to Z, white space between them) and
an end. Each word is written as its bytes and a space, each byte as eight binary
choices. The contexts of a byte are the ``DEPTH`` bytes before it at most, back
to the start of its word or, for a word's first bytes, the end of the word
before. For every context and choice a
Krichevsky-Trofimov estimator counts what the training texts did; the weights
of context-tree weighting mix the estimates of all depths, and a context that
was never seen leaves the estimate to the depth above it.

Nothing learned is broadcast but the counts for contexts of one byte, whose
number is fixed. Texts are dealt into blocks by hash. A block sends the hashes
of its distinct words and byte sequences to shards and gets a number back for
each, packed in arrays, so the work grows with the text and no task sees more
than its share.

Null texts count as empty: they have only the end. Rows with equal keys are
scored alike, other columns are ignored, an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.texts import Words, map_texts
from tickgrid.session import work_path

#: Bytes of the longest context.
DEPTH = 5
#: First bytes of a word whose contexts reach into the word before, and how far.
JOINT = 3
#: Bytes of text in a block, about, and blocks whose words one shard counts.
BLOCK_BYTES, BLOCKS_PER_SHARD = 6 << 20, 10
SPACE, END = 32, 10
LN10 = np.log(10)


def first_and_last(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first JOINT bytes of each word with its closing space, and its last JOINT bytes, as numbers (0: none)."""
    head, tail = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for k in range(JOINT):
        head |= np.where(k < sizes, data[np.minimum(starts + k, len(data) - 1)], 0) << (8 * k)
        tail |= np.where(k < sizes - 1, data[np.maximum(starts + sizes - 2 - k, 0)], 0) << (8 * k)
    return head, tail


class Block:
    """The byte sequences of a batch of texts, and how often texts to learn from hold them.

    A word's first bytes have contexts that reach back into the word before;
    those of later bytes end where the word starts. So the bytes of a text are
    those of its joints (end of a word, start of the next) and of the rest of
    its words, and each distinct joint and word is handled once.
    """

    def __init__(self, texts: pa.Array, learn: np.ndarray):
        self.words = words = Words(pc.ascii_lower(pc.fill_null(texts, "")))
        self.learned = np.bincount(words.codes[learn[words.owner]], minlength=len(words.distinct))
        self.sizes = pc.binary_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        spelled = b"".join([w + b" " for w in words.distinct.cast(pa.binary()).to_pylist()]) or b"\0"
        data = np.frombuffer(spelled, np.uint8).astype(np.int64)
        starts = np.cumsum(self.sizes) - self.sizes

        # Bytes after the first ones of each word.
        place = np.arange(len(data)) - np.repeat(starts, self.sizes) if len(starts) else np.zeros(1, np.int64)
        self.rest = place >= JOINT
        code = data.copy()
        for back in range(1, DEPTH + 1):
            context = np.where(place >= back, np.roll(data, back), np.where(place == back - 1, SPACE, 0))
            code |= context << (8 * (DEPTH + 1 - back))
        self.word_grams = code[self.rest]
        self.word_sizes = np.maximum(self.sizes - JOINT, 0)

        # Joints: the last bytes of a word (or the start of the text) and the first of the next (or the end).
        head, tail = first_and_last(data, starts, self.sizes)
        counts = words.per_row()
        last = np.cumsum(counts) - 1
        first = last - counts + 1
        before = np.full(len(words.codes), END, np.int64)
        before[1:] = tail[words.codes[:-1]]
        before[first[counts > 0]] = END
        closing = np.full(len(texts), END, np.int64)
        closing[counts > 0] = tail[words.codes[last[counts > 0]]]
        joints = np.r_[before << (8 * JOINT) | head[words.codes], closing << (8 * JOINT) | END]
        self.owner = np.r_[words.owner, np.arange(len(texts))]
        found, self.joint = np.unique(joints, return_inverse=True)
        self.joints_learned = np.bincount(self.joint[learn[self.owner]], minlength=len(found))
        context = np.zeros(len(found), np.int64)  # nearest byte lowest
        context |= found >> (8 * JOINT) << 8 | SPACE
        grams, present = [], []
        for k in range(JOINT):
            byte = found >> (8 * k) & 255
            code = byte.copy()
            for back in range(1, DEPTH + 1):
                code |= (context >> (8 * (back - 1)) & 255) << (8 * (DEPTH + 1 - back))
            grams.append(code)
            present.append(byte > 0)
            context = (context << 8 | byte) & ((1 << (8 * DEPTH)) - 1)
        self.joint_grams, self.joint_bytes = np.stack(grams, axis=1), np.stack(present, axis=1)

    def all_grams(self) -> np.ndarray:
        """Every byte sequence, those of words first."""
        return np.r_[self.word_grams, self.joint_grams[self.joint_bytes]]

    def gram_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct byte sequences and how often texts to learn from hold them."""
        found, at = np.unique(self.all_grams(), return_inverse=True)
        weights = np.r_[
            np.repeat(self.learned, self.word_sizes), np.repeat(self.joints_learned, self.joint_bytes.sum(axis=1))
        ].astype(float)
        return found, np.bincount(at, weights=weights, minlength=len(found)).astype(np.int64)

    def text_scores(self, known: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Sum of the scores of each text's bytes; ``known`` are the sorted byte sequences."""
        by_byte = np.r_[0, np.cumsum(scores[np.searchsorted(known, self.word_grams)])]
        stops = np.cumsum(self.word_sizes)
        rest = self.words.sums(by_byte[stops] - by_byte[stops - self.word_sizes])
        joint = np.zeros(self.joint_grams.shape)
        joint[self.joint_bytes] = scores[np.searchsorted(known, self.joint_grams[self.joint_bytes])]
        return rest + np.bincount(self.owner, weights=joint.sum(axis=1)[self.joint], minlength=self.words.rows)

    def word_keys(self) -> np.ndarray:
        """Negative 64-bit hashes, which no byte sequence equals."""
        hashed = [xxhash.xxh3_64_intdigest(w) for w in self.words.distinct.cast(pa.binary()).to_pylist()]
        return (np.array(hashed, np.uint64) | np.uint64(1 << 63)).view(np.int64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to all choices seen so far."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def log_weighted(own: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """Half of the context's own estimate and half of what its longer contexts give."""
    return np.logaddexp(own, deeper) - np.log(2)


class Level:
    """The binary counts of all contexts of one length, for one of the eight choices."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, depth: int, bit: int):
        byte = codes & 255
        context = codes >> (8 * (DEPTH + 1 - depth))
        nodes, self.first, self.at = np.unique(
            context << 8 | (256 | byte) >> (8 - bit), return_index=True, return_inverse=True
        )
        self.nodes = nodes
        self.choice = byte >> (7 - bit) & 1
        self.zeros, self.ones = (
            np.bincount(self.at, weights=counts * (self.choice == c), minlength=len(nodes)) for c in (0, 1)
        )
        self.own = log_estimate(self.zeros, self.ones)

    def sum_into(self, above: Level, values: np.ndarray) -> np.ndarray:
        """Sum the nodes' values over the contexts that are one byte shorter."""
        return np.bincount(above.at[self.first], weights=values, minlength=len(above.nodes))


def tree(codes: np.ndarray, counts: np.ndarray, bit: int) -> tuple[list[Level], list[np.ndarray], np.ndarray]:
    """Levels from two bytes of context on, each node's weight of its own estimate, and the shortest contexts' totals."""
    levels = [Level(codes, counts, depth, bit) for depth in range(2, DEPTH + 1)]
    weights, total = [np.ones(len(levels[-1].nodes))], levels[-1].own
    for above, below in zip(levels[-2::-1], levels[:0:-1], strict=True):
        deeper = below.sum_into(above, total)
        total = log_weighted(above.own, deeper)
        weights.insert(0, np.exp(above.own - np.log(2) - total))
    return levels, weights, total


def mix(level_choice: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray, deeper: np.ndarray | None, seen: np.ndarray | None) -> np.ndarray:
    """Probability of the choice made: the own estimate mixed with that of the longer context, if it was seen."""
    own = (np.where(level_choice, ones, zeros) + 0.5) / (zeros + ones + 1)
    return own if deeper is None else np.where(seen, weight * own + (1 - weight) * deeper, own)


def short_contexts(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """For one shard: what contexts of two bytes pass up to each context of one byte."""
    parts = []
    for bit in range(8):
        levels, _, total = tree(codes, counts, bit)
        top, nodes = levels[0], levels[0].nodes
        up = nodes >> 16 << 8 | nodes & 255
        for value in (total, top.zeros, top.ones):
            parts.append(np.stack([up, np.full(len(up), len(parts) % 3), value]))
    up, kind, value = np.concatenate(parts, axis=1)
    found, at = np.unique(up, return_inverse=True)
    sums = [np.bincount(at, weights=value * (kind == k), minlength=len(found)) for k in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *map(pa.array, sums)], ["node", "deeper", "zeros", "ones"])


class Top:
    """Counts and weights of contexts of one byte and of none: 65,536 numbers of each kind at most."""

    def __init__(self, table: pa.Table):
        node = table["node"].to_numpy()
        deeper, zeros, ones = (table[c].to_numpy() for c in ("deeper", "zeros", "ones"))
        self.zeros, self.ones, self.weight = (np.zeros((257, 256)) for _ in range(3))  # row 256: no context
        own = log_estimate(zeros, ones)
        total = log_weighted(own, deeper)
        at = node >> 8, node & 255
        self.zeros[at], self.ones[at], self.weight[at] = zeros, ones, np.exp(own - np.log(2) - total)
        self.zeros[256], self.ones[256] = self.zeros[:256].sum(axis=0), self.ones[:256].sum(axis=0)
        passed = np.bincount(node & 255, weights=total, minlength=256)
        own = log_estimate(self.zeros[256], self.ones[256])
        self.weight[256] = np.exp(own - np.log(2) - log_weighted(own, passed))


def gram_scores(codes: np.ndarray, counts: np.ndarray, top: Top) -> np.ndarray:
    """log10 probability of each byte after its contexts."""
    score = np.zeros(len(codes))
    nearest, byte = codes >> (8 * DEPTH), codes & 255
    for bit in range(8):
        levels, weights, _ = tree(codes, counts, bit)
        p = seen = None
        for level, weight in zip(levels[::-1], weights[::-1], strict=True):
            zeros, ones = level.zeros[level.at], level.ones[level.at]
            p = mix(level.choice, zeros, ones, weight[level.at], p, seen)
            seen = zeros + ones > 0
        node = (256 | byte) >> (8 - bit)
        for row in (nearest, np.full(len(codes), 256)):
            zeros, ones = top.zeros[row, node], top.ones[row, node]
            p = mix(levels[0].choice, zeros, ones, top.weight[row, node], p, seen)
            seen = zeros + ones > 0
        score += np.log(p)
    return score / LN10


def arrow(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def learn(docs: DataFrame) -> DataFrame:
    """(gram, score) of every byte sequence of the corpus; ``docs``: text, held_out."""
    spark = docs.sparkSession

    def count():
        def step(batch):
            learned = ~batch.column(1).to_numpy(zero_copy_only=False)
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in Block(batch.column(0), learned).gram_counts()], ["gram", "n"]
            )

        return step

    path = work_path(spark, "byte-contexts")
    counted = map_texts(docs.select("text", "held_out"), "text", count, "gram bigint, n bigint", BLOCK_BYTES)
    # Contexts that share their two nearest bytes are weighted together.
    nearest = F.shiftright("gram", 8 * (DEPTH - 1)).alias("nearest")
    counted.groupBy("gram").agg(F.sum("n").alias("n")).select("gram", "n", nearest).write.parquet(path)
    sequences = spark.read.parquet(path)
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = sequences.groupBy(F.pmod(F.xxhash64("nearest"), F.lit(shards)).alias("shard"))

    def columns(table: pa.Table) -> list[np.ndarray]:
        return [table[c].to_numpy() for c in ("gram", "n")]

    passed = grouped.applyInArrow(
        lambda t: pa.Table.from_batches([short_contexts(*columns(t))]),
        "node bigint, deeper double, zeros double, ones double",
    )
    top = Top(passed.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("deeper", "zeros", "ones")]).toArrow())
    return grouped.applyInArrow(
        lambda t: pa.table({"gram": t["gram"], "score": gram_scores(*columns(t), top)}), "gram bigint, score double"
    )


def questions(grams: np.ndarray, words: np.ndarray, shards: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct keys of a block, and for each shard the places of those it answers."""
    keys = np.r_[grams, words]
    shard = keys % shards
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    return keys, [order[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def ask(table: pa.Table, shards: int) -> pa.Table:
    """One block's distinct keys for each shard; words with their counts in texts to learn from."""
    table = table.sort_by("row")
    block = Block(table["text"].combine_chunks(), ~table["held_out"].to_numpy())
    grams = np.unique(block.all_grams())
    keys, spans = questions(grams, block.word_keys(), shards)
    n = np.r_[np.zeros(len(grams), np.int64), block.learned]
    return pa.table({
        "block": pa.array([table["block"][0].as_py()] * shards, pa.int32()),
        "shard": pa.array(range(shards), pa.int32()),
        "keys": pa.array([arrow(keys[s]) for s in spans], pa.binary()),
        "n": pa.array([arrow(n[s].astype(np.int32)) for s in spans], pa.binary()),
    })


def answer(asked: pa.Table, scores: pa.Table) -> pa.Table:
    """One shard: for each block, the count of its words in the training texts and the score of its byte sequences."""
    spans = [np.frombuffer(x, np.int64) for x in asked["keys"].to_pylist()]
    keys = np.concatenate([*spans, np.zeros(0, np.int64)])
    n = np.concatenate([*(np.frombuffer(x, np.int32) for x in asked["n"].to_pylist()), np.zeros(0, np.int32)])
    known, at = np.unique(keys, return_inverse=True)
    value = np.bincount(at, weights=n, minlength=len(known))
    total, distinct = value.sum(), int((value > 0).sum())
    value[np.searchsorted(known, scores["gram"].to_numpy())] = scores["score"].to_numpy()
    values, ends = value[at], np.cumsum([0, *map(len, spans)])
    size = len(spans)
    return pa.table({
        "block": asked["block"], "shard": asked["shard"],
        "vals": pa.array([arrow(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
        "total": pa.array([total] * size, pa.float64()), "different": pa.array([distinct] * size, pa.int64()),
    })


def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum up the answers for each text of a block, asked in the same order of texts."""
    texts, answers = texts.sort_by("row"), answers.sort_by("shard")
    learned = ~texts["held_out"].to_numpy()
    block = Block(texts["text"].combine_chunks(), learned)
    grams = np.unique(block.all_grams())
    words = block.word_keys()
    keys, spans = questions(grams, words, len(answers))
    vals = np.zeros(len(keys))
    for at, x in zip(spans, answers["vals"].to_pylist(), strict=True):
        vals[at] = np.frombuffer(x, np.float64)
    ends = answers["ends"].to_numpy()[0]  # texts to learn from, each with one end
    tokens = answers["total"].to_numpy().sum() + ends
    different = answers["different"].to_numpy().sum() + (ends > 0)
    seen = vals[len(grams):]
    n = block.words.per_row() + 1
    return pa.table({
        "id": texts["id"], "held_out": texts["held_out"], "n_tokens": pa.array(n),
        "n_known": pa.array((block.words.sums((seen > 0).astype(float)) + (ends > 0)).astype(np.int64)),
        "train_tokens": pa.array(np.full(len(n), tokens, np.int64)),
        "base_score": pa.array(
            block.words.sums(np.log10(seen + 1)) + np.log10(ends + 1) - n * np.log10(tokens + different + 1)
        ),
        "score": pa.array(block.text_scores(grams, vals[: len(grams)])),
    })


def score_documents(docs: DataFrame, held_out: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model learned from the rows where ``held_out`` is false.

    Returns the id, held_out, n_tokens (words and the end), n_known (of them in
    training texts), train_tokens, base_score (log10 probability by smoothed
    counts of tokens) and score (by the context tree).
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), held_out.alias("held_out"))
    size, ends = texts.agg(
        F.sum(F.octet_length("text")), F.count(F.when(~F.col("held_out"), 1))
    ).first()
    blocks = max(1, -(-(size or 0) // BLOCK_BYTES))
    shards = -(-blocks // BLOCKS_PER_SHARD)
    scores = learn(texts).withColumn("shard", F.pmod("gram", F.lit(shards)).cast("int"))
    dealt = texts.withColumn("row", F.xxhash64("id", "text")).withColumn("block", F.pmod("row", F.lit(blocks)).cast("int"))
    asked = dealt.groupBy("block").applyInArrow(
        lambda t: ask(t, shards), "block int, shard int, keys binary, n binary"
    )
    answers = (
        asked.groupBy("shard").cogroup(scores.groupBy("shard"))
        .applyInArrow(answer, "block int, shard int, vals binary, total double, different bigint")
        .withColumn("ends", F.lit(ends))
    )
    kind = docs.schema[id].dataType.simpleString()
    return (
        dealt.groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(
            score_block,
            f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
        .withColumnRenamed("id", id)
    )
