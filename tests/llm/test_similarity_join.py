"""Near duplicates among many documents that share most of their text."""

import random

from pyspark.sql import functions as F

from tickgrid.llm import similarity_join
from tickgrid.llm.texts import map_texts


def words(draw, n):
    return [f"w{draw.randrange(10**9)}" for _ in range(n)]


def form_letters(copies, pairs):
    """Texts that share 70 % of their words; the last ``pairs`` ones are near copies of the first."""
    draw = random.Random(4)
    shared = words(draw, 210)
    texts = [shared + words(draw, 90) for _ in range(copies)]
    for k in range(pairs):  # five or six words changed, each in five runs
        changed = list(texts[k])
        for at in range(215, 215 + 5 * (5 + k % 2), 5):
            changed[at] = f"changed{k}"
        texts.append(changed)
    return texts


def jaccard(a, b):
    a, b = ({tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_crowded_paths_lose_no_pair_and_form_no_false_cluster(spark):
    copies, pairs = 2000, 60
    texts = form_letters(copies, pairs)
    assert jaccard(texts[0], texts[1]) < 0.6
    assert all(0.8 <= jaccard(texts[k], texts[copies + k]) < 0.86 for k in range(pairs))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    got = similarity_join.near_duplicates(docs).where("n_links > 0").collect()
    assert {tuple(r) for r in got} == {(k + side, k, 1) for k in range(pairs) for side in (0, copies)}

    rows = docs.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("row"), "text")
    described = map_texts(
        rows, "text", similarity_join.describe, "id long, row long, set long, sketch binary, paths array<bigint>"
    )
    sizes = similarity_join.cluster(described).groupBy("root").count()
    assert sizes.agg(F.max("count")).first()[0] == 2


def test_runs_follow_from_the_recall():
    assert similarity_join.missed() ** similarity_join.RUNS <= 1 - similarity_join.RECALL
