"""Matrix directories as text: ``<dir>/data/*`` entry lines and ``<dir>/size``.

An entry line is ``tag row col value`` separated by any run of spaces and
tabs, with extra fields ignored; ``size`` holds ``rows cols``. Input is a
table of raw lines ``(file_path, line_no, line)``; a directory's name is the
folder holding ``data/`` and ``size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.operators import matrix as M
from tickgrid.sources import hadoop_fs
from tickgrid.sources.text_lines import read_lines

_INDEX = r"^[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATA_PATH = r"(?:^|/)([^/]+)/data/[^/]+$"
_SIZE_PATH = r"(?:^|/)([^/]+)/size$"


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def classify_entries(lines: DataFrame) -> DataFrame:
    """Non-blank data lines with typed fields and ``reason`` (null when good)."""
    data = lines.where(F.col("file_path").rlike(_DATA_PATH)).withColumn(
        "mtx", F.regexp_extract("file_path", _DATA_PATH, 1)
    )
    t = data.withColumn("__t", _trimmed(F.col("line"))).where(F.col("__t") != "")
    f = F.split(F.col("__t"), r"[ \t]+")
    t = t.withColumn("__f", f)
    get = lambda n: F.when(F.size("__f") >= n, F.element_at("__f", n))
    t = (
        t.withColumn("tag", get(1))
        .withColumn("__row", get(2))
        .withColumn("__col", get(3))
        .withColumn("__val", get(4))
        .withColumn("i", F.when(F.col("__row").rlike(_INDEX), F.col("__row").try_cast("bigint")))
        .withColumn("j", F.when(F.col("__col").rlike(_INDEX), F.col("__col").try_cast("bigint")))
        .withColumn("value", F.when(F.col("__val").rlike(_NUMBER), F.col("__val").try_cast("double")))
    )
    finite = ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    reason = (
        F.when(F.size("__f") < 4, F.lit("field_count"))
        .when(F.col("i").isNull(), F.lit("row"))
        .when(F.col("j").isNull(), F.lit("col"))
        .when(F.col("value").isNull() | ~finite, F.lit("value"))
    )
    return t.withColumn("reason", reason)


def scan_entries(lines: DataFrame) -> DataFrame:
    """Good entry lines: ``mtx, file_path, line_no, tag, i, j, value``."""
    return classify_entries(lines).where(F.col("reason").isNull()).select(
        "mtx", "file_path", "line_no", "tag", "i", "j", "value"
    )


def bad_entries(lines: DataFrame) -> DataFrame:
    """Entry lines that give no entry, with path, line number and reason."""
    return classify_entries(lines).where(F.col("reason").isNotNull()).select(
        "mtx", "file_path", "line_no", "line", "reason"
    )


def read_shapes(lines: DataFrame) -> DataFrame:
    """Declared shape of every directory with a ``size`` file.

    The shape is the first two whitespace-separated integers of the first
    non-blank line.
    """
    sizes = lines.where(F.col("file_path").rlike(_SIZE_PATH)).withColumn(
        "__t", _trimmed(F.col("line"))
    ).where(F.col("__t") != "")
    first = sizes.groupBy("file_path").agg(F.min_by("__t", "line_no").alias("__t"))
    f = F.split(F.col("__t"), r"\s+")
    return first.select(
        F.regexp_extract("file_path", _SIZE_PATH, 1).alias("mtx"),
        F.element_at(f, 1).try_cast("bigint").alias("n_rows"),
        F.element_at(f, 2).try_cast("bigint").alias("n_cols"),
    )


def entries_of(lines: DataFrame, names: list[str]) -> DataFrame:
    """Good entries of the named directories, repeats kept (a UNION ALL)."""
    return scan_entries(lines).where(F.col("mtx").isin(names)).select("tag", "i", "j", "value")


def shape_from(shapes: DataFrame, name: str) -> tuple[int, int]:
    return M.shape_of(shapes, name)


def operand(
    entries: DataFrame, tag: str, n_rows: int, n_cols: int
) -> M.Matrix:
    """Entries carrying ``tag`` as a matrix of the given shape.

    Entries outside the shape are left out; a repeated coordinate keeps its
    greatest value.
    """
    e = entries.where(F.col("tag") == tag)
    return M.clean(e, n_rows, n_cols)


def read_matrix_dir(spark: SparkSession, path: str, tag: str | None = None) -> M.Matrix:
    """Read a matrix directory written as text (``data/`` may be absent)."""
    root = path.rstrip("/")
    size_lines = read_lines(spark, f"{root}/size")
    size_lines = size_lines.withColumn("file_path", F.lit(f"{root}/size"))
    shape = read_shapes(size_lines).first()
    if shape is None or shape["n_rows"] is None or shape["n_cols"] is None:
        raise ValueError(f"{root}/size does not hold two integers")
    n_rows, n_cols = int(shape["n_rows"]), int(shape["n_cols"])
    if not hadoop_fs.exists(spark, f"{root}/data") or not hadoop_fs.list_files(spark, f"{root}/data"):
        return M.empty(spark, n_rows, n_cols)
    data = read_lines(spark, f"{root}/data")
    good = scan_entries(data)
    if tag is not None:
        good = good.where(F.col("tag") == tag)
    return M.clean(good, n_rows, n_cols)


def read_matrix(spark: SparkSession, path: str, tag: str | None = None) -> M.Matrix:
    """Read a matrix directory (``data/`` and ``size``) as a :class:`Matrix`."""
    return read_matrix_dir(spark, path, tag)


def read_entries(spark: SparkSession, *paths: str) -> DataFrame:
    """Entries ``(tag, i, j, value)`` of several matrix directories, repeats kept."""
    data = [f"{p.rstrip('/')}/data" for p in paths if hadoop_fs.exists(spark, f"{p.rstrip('/')}/data")]
    if not data:
        return spark.createDataFrame([], "tag string, i bigint, j bigint, value double")
    return scan_entries(read_lines(spark, data)).select("tag", "i", "j", "value")
