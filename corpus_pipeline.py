"""Corpus preparation for language-model training, as stages over ``documents``.

Each stage takes (spark, docs, tables_dir) and works on all rows that the one
before it kept. Its result is written as Parquet before the next stage reads it.
Texts that a stage changes get their new length in ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm import line_dedup, packing, pseudonyms, similarity_join, toxicity
from tickgrid.llm.queries import REPORT_KEY, table, vocabulary
from tickgrid.session import work_path


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of each text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are likely to be toxic."""
    return toxicity.keep_clean(docs, toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove later occurrences of passages of three lines or more."""
    return measured(line_dedup.remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.keep_one_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms."""
    return measured(pseudonyms.pseudonymise(docs, REPORT_KEY))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences, one row for each piece of a document."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
