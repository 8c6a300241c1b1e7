"""Text and vector operators against brute force, round trips and held-out accuracy, with odd rows."""

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickgrid.llm import (
    bpe, exact_search, fingerprints, language_id, language_model, line_dedup, packing, pseudonyms, similarity_join,
    toxicity,
)
from tickgrid.llm.queries import vocabulary

# Columns named like the operators' own ones must pass through or be ignored.
SCHEMA = "doc_id long, text string, lang string, id string, key1 int, row int, set int, n int"


def table(spark, texts, lang=None):
    rows = [(k, t, lang[k] if lang else None, "x", 1, 2, 3, 4) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed, words, syllables="ka to mi re su lo ne pa"):
    draw = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(1, 3000)
    texts = [None, "", " \n\t ", "One, TWO <|endoftext|>three ΑΣ é́", long, long, prose(2, 4), "aaaaaaa aaa!!! 12 34", None]
    df = table(spark, texts)
    return df.unionByName(df.where("doc_id = 4")).unionByName(df.limit(1).withColumn("doc_id", F.lit(None).cast("long")))


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd):
    spec = vocabulary()
    empty = odd.where("false")
    model = toxicity.fit_toxicity(odd, odd.select("doc_id", F.lit(0).alias("toxic")))
    n = odd.count()
    for docs, rows in ((odd, n), (empty, 0)):
        assert toxicity.score_toxicity(docs, model).count() == rows
        assert toxicity.keep_clean(docs, model).columns == docs.columns
        assert line_dedup.remove_repeated_lines(docs).count() == rows
        assert pseudonyms.pseudonymise(docs, "k").columns == docs.columns
        assert similarity_join.near_duplicates(docs).count() == rows
        assert language_id.predict_languages(docs, language_id.fit_languages(docs)).count() == rows
        assert language_model.score_documents(docs, F.lit(False)).count() == rows
        assert bpe.encoding_digests(docs, spec).count() == rows
        assert packing.pack_documents(docs, spec).where("start = 0").count() == rows
        assert docs.select(fingerprints.fingerprint(F.col("text")).alias("f")).where("f is null").count() == 0


def test_encoding_equals_the_library_and_decodes(spark, odd):
    spec = vocabulary()
    library = Tokenizer.from_str(spec)
    encoded = bpe.encode_documents(odd.where("doc_id is not null"), spec)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded, spec).collect()}
    for r in encoded.collect():
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == want
        assert decoded[r.doc_id] == library.decode(want, skip_special_tokens=False)


def test_packed_pieces_hold_every_id_once(spark):
    spec = vocabulary()
    texts = [prose(k, 40 * k) for k in range(40)]
    library = Tokenizer.from_str(spec)
    rows = packing.pack_documents(table(spark, texts), spec).collect()
    for k, t in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist()
        assert ids == [*library.encode(t, add_special_tokens=False).ids, 1]
    full = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full[r.sequence_id]
        full[r.sequence_id] += r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in full.values())


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-3, 4, (400, 12))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(400, None), (401, [1, None])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in exact_search.top_products(df, df.where("id % 40 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    for q in range(0, 400, 40):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        assert [got[q][k] for k in range(1, 6)] == [(k, scores[k]) for k in best]


def test_a_task_returns_the_best_rows_of_all_its_blocks_once():
    draw = np.random.default_rng(6)
    ids, vectors = np.arange(900), draw.integers(-200, 200, (900, 20))
    def packed(chosen, before=""):
        columns = ("ids", ids), ("keys", ids), ("vectors", vectors.astype("<i2"))
        return {f"{before}{c}": x[chosen].tobytes() for c, x in columns}
    asked = [packed(slice(0, 30), "query_"), packed(slice(30, 50), "query_")]
    pairs = [{"width": 20} | q | packed(slice(at, at + 100)) for q in asked for at in range(0, 900, 100)]
    found = [r for b in exact_search.compare_blocks([pa.RecordBatch.from_pylist(pairs)], 5) for r in b.to_pylist()]
    assert len(found) == 50 * 6
    for q in range(50):
        scores = vectors @ vectors[q]
        best = np.lexsort((ids, -scores))[:6]
        assert [(r["id"], r["score"], r["own"]) for r in found if r["query_id"] == q] == [(k, scores[k], k == q) for k in best]


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for k in range(12):  # groups of near copies: a few words replaced
        base = prose(k, 120).split()
        for copy in range(k):
            words = list(base)
            for at in random.Random(copy).sample(range(120), copy % 4):
                words[at] = f"changed{copy}"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    links = {a: {b for b in range(len(texts)) if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in range(len(texts))}
    got = similarity_join.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in got} == {a: len(b) for a, b in links.items()}
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[a] == classes[b] for a in links for b in links[a])
    assert all(classes[classes[a]] == classes[a] <= a for a in classes)


def test_rows_without_an_id_are_linked(spark):
    a, b = prose(1, 80), prose(2, 80)
    rows = [(None, a), (None, a), (4, a + " end"), (None, b), (None, b + " end"), (6, prose(3, 80))]
    got = similarity_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in got) == {(None, 4, 2): 2, (4, 4, 2): 1, (None, None, 1): 2, (6, 6, 0): 1}


def test_later_passages_go_and_first_ones_stay(spark):
    passage = "one\ntwo\nthree\nfour"
    texts = [f"start\n{passage}\nend", f"other\n{passage}\nlast", "one\ntwo\nelse", "same\n" * 6]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "other\nlast", 2: texts[2], 3: "same\nsame\nsame\n"}


def test_one_document_of_each_group_stays(spark):
    a, b, c = (prose(k, 80) for k in range(3))
    rows = [(5, a), (3, a + " end"), (5, b), (7, c), (7, c), (None, c), (8, None), (9, "")]
    got = similarity_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(3, a + " end"), (5, b), (None, c), (8, None), (9, "")}


def test_one_of_equal_texts_without_words_stays(spark):
    rows = [(1, "two words"), (2, ""), (3, ""), (4, ""), (5, "\n"), (6, "\n"), (7, None), (8, None)]
    got = similarity_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 5, 7, 8]


def test_columns_with_the_names_of_helpers_pass_through(spark):
    text = "one\ntwo\nthree\nmail ann.3@mail.example"  # made up for this test
    rows = [(1, text, 7, 8, 9), (2, text, 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key1 int, covered int, _found int")
    for got in (line_dedup.remove_repeated_lines(docs), pseudonyms.pseudonymise(docs, "k"), similarity_join.keep_one_of_each(docs)):
        assert got.columns == docs.columns
        assert {tuple(r)[2:] for r in got.collect()} == {(7, 8, 9)}


def test_pseudonyms_keep_form_and_links(spark):
    # Values made up for this test; the second card number has a wrong check digit.
    values = "4539578763621486 4539578763621487 10.20.30.40 300.1.1.1 2021-02-28 2021-02-30 +1 (625) 555-7196 ann.3@mail.example"
    texts = [values, f"again: {values}.", "no values, 12 only"]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(table(spark, texts), "secret").collect()}
    assert got[1] == f"again: {got[0]}." and got[2] == texts[2]
    for old in ("4539578763621486", "10.20.30.40", "2021-02-28", "555-7196", "ann.3"):
        assert old not in got[0]
    for kept in ("4539578763621487", "300.1.1.1", "2021-02-30", "@mail.example"):
        assert kept in got[0]
    assert re.sub("[a-z]", "a", re.sub(r"\d", "9", got[0].split("+")[1])) == re.sub("[a-z]", "a", re.sub(r"\d", "9", values.split("+")[1]))
    days = spark.range(pseudonyms.DAYS[0] * pseudonyms.DAYS[1]).select(pseudonyms.permuted_number(F.col("id"), pseudonyms.DAYS, "k").alias("x"))
    assert days.agg(F.count_distinct("x"), F.min("x"), F.max("x")).first()[:] == (73100, 0, 73099)


def test_fingerprints_locate_an_edit(spark):
    a = "First line. More.\nSecond line.\n\nNew section.\nIts end."
    b = a.replace("Second", "Changed")
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")
    ).select("a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("s"), fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("where")).first()
    assert row.a != row.b and 0.5 < row.s < 1
    assert [tuple(x) for x in row["where"]] == [(0, 1)]


def test_language_model_is_a_distribution_and_counts_tokens(spark):
    texts = [prose(k, 60) for k in range(60)]
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in range(60)}
    df = table(spark, texts)
    got = {r.doc_id: r for r in language_model.score_documents(df, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()}
    tokens = {k: [*t.split(), "\n"] for k, t in enumerate(texts)}
    counts = Counter(w for k, ws in tokens.items() if not held[k] for w in ws)
    for k, ws in tokens.items():
        base = sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws)
        assert abs(got[k].base_score - base) < 1e-6
        assert (got[k].n_tokens, got[k].n_known) == (61, sum(w in counts for w in ws))
    codes = (97 << 40 | 98 << 32) | np.arange(256)  # all bytes after one context, some of them seen
    n = np.where(np.arange(256) % 50 == 0, 9, 0)
    import pyarrow as pa
    top = language_model.Top(pa.Table.from_batches([language_model.short_contexts(codes, n)]))
    assert abs((10 ** language_model.gram_scores(codes, n, top)).sum() - 1) < 1e-9


def test_languages_and_toxicity_are_learned(spark):
    kinds = {"a": "ka to mi re su lo", "b": "schi ung ver ein tz"}
    lang = [random.Random(k).choice("ab") for k in range(80)]
    df = table(spark, [prose(k, 50, kinds[x]) for k, x in enumerate(lang)], lang)
    found = language_id.predict_languages(df, language_id.fit_languages(df.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == lang[r.doc_id] for r in found)
    # Made-up insults mark the toxic texts of this test.
    texts = [prose(k, 60) + (" zwirbel grumpfig" * 3 if k % 3 == 0 else "") + " " + prose(k + 999, 9) for k in range(240)]
    df = table(spark, texts)
    labels = df.where("doc_id < 180").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    for r in toxicity.score_toxicity(df, toxicity.fit_toxicity(df, labels)).where("doc_id >= 180").collect():
        assert (r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 3 == 0)


def test_toxicity_scores_follow_the_shares_of_all_labels(spark):
    # A made-up insult marks half of the toxic texts; the others look like ordinary ones.
    toxic = [k % 10 == 0 for k in range(1200)]
    texts = []
    for k, x in enumerate(toxic):
        words = prose(k, 60).split()
        if k % 20 == 0:
            for at in (7, 23, 41):
                words[at] = "zwirbel"
        texts.append(" ".join(words))
    df = table(spark, texts)
    labels = spark.createDataFrame([(k, int(x)) for k, x in enumerate(toxic)], "doc_id long, toxic int")
    for most in (3000, 100):  # all labels, and as many of either class
        model = toxicity.fit_toxicity(df, labels, max_per_class=most)
        assert model.weights is not None
        assert abs(toxicity.score_toxicity(df, model).agg(F.avg("score")).first()[0] - 0.1) < 0.02
