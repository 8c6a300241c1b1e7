"""Lexical search against a plain scoring of every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import pytest
from pyspark.sql import functions as F

from tickgrid.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain(docs, items, k):
    counts = [(id, terms(text)) for id, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = {}
    for id, text in items:
        asked.setdefault(id, set()).update(terms(text))
    out = set()
    for item, words in asked.items():
        scored = []
        for id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in words if c[t]
            )
            if score > 0:
                scored.append((-score, id is None, id))
        out |= {(item, rank, id, -score) for rank, (score, _, id) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def made(spark):
    draw = random.Random(7)
    words = ["Ärger", "café", "ONE", "two", "3", "x_y", "κόσμε", "a", "b", "c", "the", "the", "the"]
    text = lambda n: draw.choice([" ", "\n", "--"]).join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(1, 12))) for i in range(300)]
    docs += [(1000 + i, "the one\x00two") for i in range(200)]  # one bag holds a large share of all rows
    docs += [(2000, None), (2001, ""), (2002, " .,\n"), (5, "the ONE the"), (5, "the ONE the"), (3000, text(40_000)), (None, "café café")]
    items = [(1, "The one, TWO!"), (2, "café"), (2, "κόσμε 3"), (3, None), (4, "unseen"), (None, "b b a"), (5, "")]
    return docs, items


@pytest.mark.parametrize("k", [3, 50])
@pytest.mark.parametrize("item_bytes", [4 << 20, 8])
def test_results_equal_a_plain_scoring(spark, made, k, item_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    docs, items = made
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"n": F.lit(1), "bag": F.lit("x")}).repartition(4)
    i = spark.createDataFrame(items, "item_id long, text string").withColumn("item", F.lit(9))
    found = lexical_search.top_documents(d, i, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain(docs, items, k) and len(rows) == len(set(rows))


def test_empty_tables_give_an_empty_result(spark, made):
    d = spark.createDataFrame(made[0], "doc_id long, text string")
    i = spark.createDataFrame(made[1], "item_id long, text string")
    none = F.lit(False)
    assert lexical_search.top_documents(d.where(none), i).count() == 0
    assert lexical_search.top_documents(d, i.where(none)).count() == 0
