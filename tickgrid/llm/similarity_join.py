"""Near duplicates: a join of word-shingle sets by the chosen-path method.

Each text is the set of its runs of five words. In every run of the join, a set
follows random paths: at each step it picks those of its own shingles that a
hash of the path so far selects, about 1/THRESHOLD of them. Two sets that share
most shingles follow a common path with a fair chance; sets that share a passage
part ways after a few steps. Sets at the end of a path are compared by sketches,
and the runs are repeated until a pair at the threshold is missed at most once in
1/(1 - RECALL) times. Linked sets form clusters, and inside a cluster all pairs
are compared exactly.

Texts with equal sets are joined as one. Where a path stays crowded, its sets
share most of their shingles, and the same crowd meets on many paths. Such sets
are compared once for all paths, each with every other, in pairs of blocks. Large
clusters are compared in blocks too, so no task gets a whole hot group, no pair
of a crowd is left out, and no table of all pairs is written.

Texts of fewer than five words are one shingle. Null texts and texts without
words have no links and a class of their own. Rows with equal id and text are
told apart only by their number. An empty table gives an empty result.
"""

from __future__ import annotations

from math import ceil, exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.texts import Words, grouped_rows, map_texts
from tickgrid.session import write_once

SHINGLE, THRESHOLD = 5, 0.8
STEPS = 3
#: Part of the pairs at the threshold that the runs together find, at least.
RECALL = 0.999


def missed(similarity: float = THRESHOLD, steps: int = STEPS) -> float:
    """Chance that two sets of equal size share no path of one run: that of a branching process to die out."""
    shared, out = 2 * similarity / (1 + similarity) / THRESHOLD, 0.0
    for _ in range(steps):
        out = exp(shared * (out - 1))
    return out


RUNS = ceil(log(1 - RECALL) / log(missed()))
#: Bins of a sketch, and the estimated similarity from which sets are linked, six standard errors below the threshold.
BINS, ALIKE = 2048, 0.72
#: Sets that make a path crowded, and sets in a block of a crowd or cluster.
BUCKET, BLOCK = 256, 512


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's runs of words (lower case)."""
    words = Words(pc.utf8_lower(pc.fill_null(texts, "")))
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in words.distinct.cast(pa.binary()).to_pylist()], np.uint64)
    tokens = hashed[words.codes] if len(hashed) else np.zeros(0, np.uint64)
    rolled = np.zeros(len(tokens), np.uint64)
    for k in range(SHINGLE):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + np.r_[tokens[k:], np.zeros(min(k, len(tokens)), np.uint64)]
    rolled = mixed(rolled)
    ends = np.cumsum(words.per_row())
    out = []
    for start, stop in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist(), strict=True):
        if stop - start >= SHINGLE:
            out.append(np.unique(rolled[start : stop - SHINGLE + 1]))
        elif stop > start:
            out.append(np.array([xxhash.xxh3_64_intdigest(tokens[start:stop].tobytes())], np.uint64))
        else:
            out.append(tokens[:0])
    return out


def sketch(shingles: np.ndarray) -> bytes:
    """For each bin of hash values, whether it holds any, and one bit of the least; as two rows of bits."""
    out = np.zeros((2, BINS), np.uint8)
    bins = (shingles >> np.uint64(53)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    out[0, bins[first]] = 1
    out[1, bins[first]] = shingles[first] & np.uint64(1)
    return np.packbits(out).tobytes()


def similarities(sketches: list[bytes]) -> np.ndarray:
    """Estimated Jaccard similarity of all pairs: bits of different shingles agree half the time and cancel out."""
    bits = np.unpackbits(np.frombuffer(b"".join(sketches), np.uint8)).reshape(-1, 2, BINS).astype(np.float32)
    filled, signs = bits[:, 0], 2 * bits[:, 1] - bits[:, 0]
    sizes = filled.sum(axis=1)
    return signs @ signs.T / (sizes[:, None] + sizes[None, :] - filled @ filled.T)


def paths(shingles: np.ndarray) -> np.ndarray:
    """The ends of all paths that a set follows."""
    limit = np.uint64(min(2.0**64 - 2048, 2.0**64 / (THRESHOLD * len(shingles))))
    ends = mixed(np.arange(1, RUNS + 1, dtype=np.uint64))
    for _ in range(STEPS):
        drawn = mixed(shingles[None, :] ^ ends[:, None])
        at, chosen = np.nonzero(drawn <= limit)
        ends = mixed(ends[at] + drawn[at, chosen])
    return np.unique(ends).view(np.int64)


def describe() -> object:
    """Batch function: the digest of each text's set, its sketch and its paths."""

    def step(batch):
        sets = shingle_sets(batch.column("text"))
        digests = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id"), batch.column("row"), pa.array(digests, pa.int64()),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([paths(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "row", "set", "sketch", "paths"],
        )

    return step


def components(linked: np.ndarray) -> np.ndarray:
    """For a matrix of links, the first member of each one's component."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label[None, :], len(linked)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def shuffled(rows: pa.Table) -> pa.Table:
    """The rows in an order of their own for each group of sets.

    Links lead to the first member of a component. In a fixed order a set that
    meets many others would be that member everywhere, and a hot key.
    """
    ids = rows["set"].to_numpy().view(np.uint64)
    return rows.take(pa.array(np.argsort(mixed(ids ^ mixed(np.bitwise_xor.reduce(ids))), kind="stable")))


def link_bucket(rows: pa.Table) -> pa.Table:
    """Links from each set of a bucket to the first one of its component, by sketches."""
    rows = shuffled(rows)
    ids = rows["set"].to_numpy()
    first = components(similarities(rows["sketch"].to_pylist()) >= ALIKE)
    moved = first != np.arange(len(ids))
    return pa.table({"member": ids[moved], "center": ids[first[moved]]})


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, at, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[at] > 1
    kept = np.cumsum(often > 1) - 1
    owner, column = owner[shared], kept[at[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    out[np.diag_indices(len(sets))] = sizes
    return out


def link_block(rows: pa.Table) -> pa.Table:
    """Exact links of two blocks of a cluster: for each set, the documents it is linked to and a member of its component."""
    _, once = np.unique(rows["set"].to_numpy(), return_index=True)  # repeated rows bring a set twice
    rows = shuffled(rows.take(pa.array(once)))
    ids, side, copies = (rows[c].to_numpy() for c in ("set", "side", "copies"))
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
    common = intersections(sets)
    sizes = common.diagonal()
    linked = common >= (THRESHOLD - 1e-9) * (sizes[:, None] + sizes[None, :] - common)
    across = side[:, None] != side[None, :] if rows["pair"][0].as_py() else np.ones_like(linked)
    linked &= across & ~np.eye(len(ids), dtype=bool)
    first = components(linked)
    return pa.table({"member": ids, "center": ids[first], "links": (linked @ copies.astype(float)).astype(np.int64)})


def connect(links: DataFrame) -> DataFrame:
    """(node, root): the connected components of links (member, center), roots being least members.

    Labels move from members to centers and back until none changes.
    """
    links = write_once(links.where("member != center").distinct())
    nodes = links.select(F.explode(F.array("member", "center")).alias("node")).distinct()
    labels = write_once(nodes.select("node", F.col("node").alias("root"), F.lit(True).alias("moved")))
    while labels.where("moved").limit(1).count():
        new = labels.select("node", F.col("root").alias("old"), "root")
        for here, there in (("member", "center"), ("center", "member")):
            sent = (
                links.join(new.select(F.col("node").alias(here), "root"), here)
                .groupBy(F.col(there).alias("node")).agg(F.min("root").alias("sent"))
            )
            new = new.join(sent, "node", "left").select("node", "old", F.least("root", "sent").alias("root"))
        labels = write_once(new.select("node", "root", (F.col("root") != F.col("old")).alias("moved")))
    return labels.select("node", "root")


def dealt(groups: DataFrame) -> DataFrame:
    """(set, root, blocks, side): each (node, root) in one of its group's blocks."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("side")
    return groups.join(sizes, "root").select(F.col("node").alias("set"), "root", "blocks", side)


def meetings(rows: DataFrame, *columns: str) -> DataFrame:
    """Dealt rows once for each block of their group; rows with the same ``block`` meet.

    ``pair`` tells whether two blocks meet there or one meets itself.
    """
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    return rows.select("*", other).select(
        "set", *columns, (F.col("side") != F.col("other")).alias("pair"),
        F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other")).alias("block"),
    )


def cluster(known: DataFrame) -> DataFrame:
    """(node, root): sets (set, sketch, paths) that links between alike sketches connect."""
    ends = known.select("set", F.explode("paths").alias("path")).distinct()
    followed = ends.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("least")).where("n > 1")
    members = write_once(ends.join(followed, "path"))
    buckets = members.where(F.col("n") <= BUCKET).select("set", F.col("path").alias("block"))
    crowds = connect(members.where(F.col("n") > BUCKET).select(F.col("set").alias("member"), F.col("least").alias("center")))
    met = buckets.unionByName(meetings(dealt(crowds)).drop("pair"))
    sketches = known.groupBy("set").agg(F.first("sketch").alias("sketch"))
    return connect(grouped_rows(met.join(sketches, "set"), "block", link_bucket, "member bigint, center bigint", 2))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id, n_links) of every row.

    ``n_links`` is the number of other rows whose shingle sets have a Jaccard
    similarity of at least THRESHOLD with the row's own; rows connected by such
    links form a class, named by its least id. Rows without an id are linked like
    others; a class in which no row has an id has no name.
    """
    kind = docs.schema[id].dataType.simpleString()
    row = F.xxhash64(F.col(id), F.col(text))  # never null, unlike the id
    texts = docs.select(F.col(id).alias("id"), row.alias("row"), F.col(text).alias("text"))
    described = write_once(
        map_texts(texts, "text", describe, f"id {kind}, row bigint, set bigint, sketch binary, paths array<bigint>")
    )
    known = described.where(F.col("set").isNotNull())

    # Every set of a cluster, from one of its documents, to all blocks it must meet.
    chosen = known.groupBy("set").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")
    )
    placed = dealt(cluster(known)).join(chosen.select("set", "row", "copies"), "set")

    def shingled():
        def step(batch):
            sets = shingle_sets(batch.column("text"))
            found = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else 0 for s in sets]
            same = pc.equal(batch.column("set"), pa.array(found, pa.int64()))
            columns = [batch.column(c) for c in ("set", "copies", "root", "blocks", "side")]
            columns.append(pa.array([s.tobytes() for s in sets], pa.binary()))
            names = ["set", "copies", "root", "blocks", "side", "shingles"]
            found = pa.RecordBatch.from_arrays(columns, names).filter(same)
            _, once = np.unique(found.column("set").to_numpy(), return_index=True)  # rows with equal id and text
            return found.take(pa.array(once))

        return step

    sets = map_texts(
        texts.select("row", "text").join(placed, "row"), "text", shingled,
        "set bigint, copies bigint, root bigint, blocks bigint, side bigint, shingles binary",
    )
    blocks = meetings(sets, "copies", "side", "shingles")
    exact = write_once(grouped_rows(blocks, "block", link_block, "member bigint, center bigint, links bigint"))
    counts = exact.groupBy(F.col("member").alias("set")).agg(F.sum("links").alias("links"))
    roots = connect(exact.select("member", "center")).withColumnRenamed("node", "set")

    # Classes are named by their least id; sets without links are classes too.
    class_of = chosen.join(counts, "set", "left").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    names = class_of.groupBy("root").agg(F.min("id").alias("class_id"))
    found = class_of.join(names, "root").select(
        "set", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return described.select("id", "set").join(found, "set", "left").select(
        F.col("id").alias(id), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of near duplicates: that with the least id, a missing one being the least.

    Rows with equal id and text are one document and stay or go together; rows
    that share only their id are different documents. Equal texts without words,
    such as empty ones, are copies of each other too; missing texts all stay.
    """
    key = F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text"))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"), F.col(text).alias("text"))
    found = near_duplicates(keyed, "key", "text").where("key != class_id").select("key").distinct()
    blank = keyed.where(~F.col("text").rlike(r"\S")).select("key", "text")
    first = blank.groupBy("text").agg(F.min("key").alias("key"))
    copies = blank.join(first, "key", "left_anti").select("key")
    return keyed.join(found.unionByName(copies), "key", "left_anti").select("doc.*")
