"""Matrix sink: a directory with ``data/`` part files and a ``size`` file.

The data is staged under the directory and published before ``size`` is
written, so a reader that finds ``size`` finds complete data; a job that
fails removes its own staging folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.functions.text import format_number, validate_float_format
from tickgrid.operators.matrix import Matrix
from tickgrid.sources import hadoop_fs


def format_cells(cells: DataFrame, tag: str = "C", float_format: str = "%.3f") -> DataFrame:
    """Add ``line``: ``tag<TAB>i<TAB>j<TAB>value`` with a printf number format."""
    if not validate_float_format(float_format):
        raise ValueError(f"not one floating-point conversion: {float_format!r}")
    line = F.concat_ws(
        "\t", F.lit(tag), F.col("i").cast("string"), F.col("j").cast("string"),
        format_number(F.col("value"), float_format),
    )
    return cells.withColumn("line", line)


def write_matrix(
    m: Matrix, path: str, tag: str = "C", float_format: str = "%.3f", num_files: int = 1
) -> None:
    """Write ``m`` as a matrix directory readable as an operand.

    ``num_files`` data files are range partitioned by ``(i, j)`` and sorted.
    Fails if ``path/size`` or ``path/data`` exists.
    """
    spark = m.cells.sparkSession
    root = path.rstrip("/")
    if hadoop_fs.exists(spark, f"{root}/size") or hadoop_fs.exists(spark, f"{root}/data"):
        raise FileExistsError(root)
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    try:
        lines = (
            format_cells(m.cells, tag, float_format)
            .repartitionByRange(int(num_files), "i", "j")
            .sortWithinPartitions("i", "j")
            .select("line")
        )
        lines.write.mode("errorifexists").text(staging)
        hadoop_fs.rename(spark, staging, f"{root}/data")
    except BaseException:
        if hadoop_fs.exists(spark, staging):
            hadoop_fs.remove_own(spark, staging)
        raise
    hadoop_fs.write_text_file(spark, f"{root}/size", f"{m.n_rows}\t{m.n_cols}\n")
