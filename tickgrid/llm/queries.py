"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes ``(spark, tables_dir)``. Jobs that encode text read the
vocabulary ``word_bpe_49k.json`` from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm import (
    bpe,
    exact_search,
    fingerprints,
    language_id,
    language_model,
    lexical_search,
    line_dedup,
    packing,
    pseudonyms,
    sharding,
    similarity_join,
    toxicity,
)
from tickgrid.llm.texts import KEY, in_fold, row_key
from tickgrid.operators.ordering import with_position

#: Key of the pseudonyms in the reports; a real run passes its own secret.
REPORT_KEY = "report"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """The text of a vocabulary file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def held_out(folds: int) -> Column:
    """Documents that a model must not learn from."""
    return in_fold(F.col("doc_id"), folds, 2)


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    return language_model.score_documents(docs, held_out(7))


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal values replaced, and whether anything was."""
    docs = table(spark, tables_dir, "documents").withColumn("before", F.xxhash64("text"))
    changed = pseudonyms.pseudonymise(docs, REPORT_KEY)
    return changed.select("doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the later occurrences of passages of three lines or more."""
    return line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they are.

    The next document is the one with the next smaller id, after the last the
    first. The edit replaces a text's last third by as many first characters of
    the next one. Only ids, hashes and lengths are ordered globally.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", *row_key("doc_id", "text"))
    slim = docs.select("doc_id", *KEY, F.length("text").alias("n_chars")).distinct()
    placed = with_position(slim, [F.desc_nulls_last("doc_id"), *map(F.col, KEY)])
    before = F.when(F.col("pos") > 1, F.col("pos") - 1).otherwise(F.lit(placed.count()))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    borrowers = placed.select(F.col("pos").alias("before"), *[F.col(k).alias(f"to_{k}") for k in KEY], third.alias("third"))
    lenders = placed.select(*KEY, before.alias("before")).join(borrowers, "before")
    lent = docs.join(lenders, KEY).select(
        *[F.col(f"to_{k}").alias(k) for k in KEY], "third", F.col("doc_id").alias("next_doc_id"),
        F.substring("text", F.lit(1), F.col("third")).alias("lent"),
        fingerprints.fingerprint(F.col("text")).alias("next_fingerprint"),
    )
    n_chars = F.length("text").cast("bigint")
    edited = F.concat(F.substring("text", F.lit(1), (n_chars - F.col("third")).cast("int")), F.col("lent"))
    prints = docs.join(lent, KEY).select(
        "doc_id", n_chars.alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(edited).alias("edited_fingerprint"), "next_fingerprint", "next_doc_id",
    )
    alike = [fingerprints.likeness(F.col("fingerprint"), F.col(c)) for c in ("edited_fingerprint", "next_fingerprint")]
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        alike[0].alias("near_edited"), alike[1].alias("near_next"), "next_doc_id",
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    languages = language_id.fit_languages(docs.where(~held_out(4)))
    return language_id.predict_languages(docs, languages).select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of all documents, one row for each piece."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the highest integer inner product for every fiftieth vector."""
    limit = float("inf")
    finite = ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == limit)
    )
    rows = table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint")).alias("vector"),
    )
    found = exact_search.top_products(rows, rows.where(F.col("id") % 50 == 0), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return similarity_join.near_duplicates(table(spark, tables_dir, "documents"))


def score_toxic_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out(4))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out(4).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(table(spark, tables_dir, "documents"), vocabulary())


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    docs, items = (table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.top_documents(docs, items, 50)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("text_md5"),
    )
    sharded = sharding.with_slots(sharding.shard_evenly(docs, F.col("text_md5"), F.col("size"), 24), "doc_id", "text_md5")
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
