"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines that are not blank are hashed. A window that
occurs more than once anywhere keeps its first occurrence, in order of document
id and place; the lines under all later occurrences are merged and removed.

Null texts stay null, and texts of fewer than three lines are kept as they are.
Rows with equal id and text are one document and keep the same lines. Other
columns pass through unchanged. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.texts import KEY, row_key
from tickgrid.session import work_path

#: Characters that don't count at the ends of a line; a line of them alone is blank.
BLANKS = " \t\r\x0b\f"
#: Lines of a window.
WINDOW = 3
#: Windows with more than this part of all repeated occurrences are joined by
#: broadcast; there can be no more than its inverse of them.
HOT_SHARE = 0.001


def lines(text: Column) -> Column:
    """The lines of a text."""
    return F.split(text, "\n", -1)


def line_windows(docs: DataFrame, id: str, text: str) -> DataFrame:
    """One row for each window: its document, first and last line, and a hash of 96 bits (w1, w2)."""
    marked = docs.select(
        F.col(id).alias("id"), *row_key(id, text),
        F.filter(
            F.transform(lines(F.col(text)), lambda x, i: F.struct(i.alias("at"), F.trim(x, F.lit(BLANKS)).alias("line"))),
            lambda x: x["line"] != "",
        ).alias("kept"),
    ).where(F.size("kept") >= WINDOW)
    hashed = marked.withColumn(
        "kept", F.transform("kept", lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h"), F.hash(x["line"]).alias("g")))
    )
    held = F.col("kept")

    def window(i: Column) -> Column:
        inside = [held[i + k] for k in range(WINDOW)]
        return F.struct(
            inside[0]["at"].alias("first"), inside[-1]["at"].alias("last"),
            F.xxhash64(*[x["h"] for x in inside]).alias("w1"), F.hash(*[x["g"] for x in inside]).alias("w2"),
        )

    return hashed.select("id", *KEY, F.inline(F.transform(F.sequence(F.lit(0), F.size("kept") - WINDOW), window)))


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines of later occurrences removed from ``text``."""
    spark = docs.sparkSession
    windows = line_windows(docs, id, text)
    path = work_path(spark, "repeated-windows")
    (
        windows.groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", *KEY, "first", "last")).alias("origin"))
        .where(F.col("n") > 1).write.parquet(path)
    )
    repeated = spark.read.parquet(path)
    share = (repeated.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(repeated.where(F.col("n") > share))  # at most 1 / HOT_SHARE rows
    parts = [
        windows.join(hot, ["w1", "w2"]),
        windows.join(repeated.where(F.col("n") <= share), ["w1", "w2"]),
    ]
    same = (F.col("origin.key1") == F.col("key1")) & (F.col("origin.key2") == F.col("key2"))
    begin = F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    later = [
        p.where(~(same & (F.col("origin.first") == F.col("first"))))
        .select(*KEY, F.explode(F.when(begin <= F.col("last"), F.sequence(begin, F.col("last")))).alias("at"))
        for p in parts
    ]
    covered = later[0].unionByName(later[1]).groupBy(*KEY).agg(F.collect_set("at").alias("covered"))
    keyed = docs.select(F.struct("*").alias("doc"), *row_key(id, text))
    held = {c: F.col("doc").getField(c) for c in docs.columns}
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    left = (
        F.when(F.col("covered").isNull(), held[text])
        .otherwise(F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
    )
    return (
        keyed.join(covered, KEY, "left")
        .withColumn("lines", F.when(F.col("covered").isNotNull(), lines(held[text])))
        .select(*[x.alias(c) for c, x in (held | {text: left}).items()])
    )
