"""Matrix jobs over the ``mtx_cells`` and ``mtx_shapes`` tables.

``X`` is tall and sparse, ``Y`` its label column, ``W`` a dense-ish right
factor, ``S`` square and sparse, ``E`` a shape with no entries. Unless a job
says otherwise, a matrix is its entries inside the declared shape, NaN
entries left out and a repeated coordinate resolved to its greatest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.operators import linalg as L
from tickgrid.operators import matrix as M
from tickgrid.operators.gram import gram
from tickgrid.operators.ordering import with_position
from tickgrid.operators.paths import cheapest_paths
from tickgrid.operators.similarity import similar_columns
from tickgrid.plans.tables import load
from tickgrid.session import work_path
from tickgrid.sources.matrix_files import format_cells, write_matrix
from tickgrid.sources.matrix_text import read_matrix_dir
from tickgrid.sources.text_lines import read_lines

# Role letters of entries: left operand, right operand, result.
TAGS = "ABC"


def matrix(spark: SparkSession, tables_dir: str, name: str) -> M.Matrix:
    """Cleaned matrix ``name`` from the job folder's tables."""
    return M.from_tables(load(spark, tables_dir, "mtx_cells"), load(spark, tables_dir, "mtx_shapes"), name)


def _xw(spark, tables_dir) -> M.Matrix:
    return M.multiply(matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "W"))


def mtx_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse product of the tall matrix X and the right factor W."""
    return _xw(spark, tables_dir).cells


def mtx_multiply_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """X times W over square tiles, four groups per dimension."""
    x, w = matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "W")
    return M.multiply_blocked(x, w, groups=4).cells


def mtx_sort_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of X times W with their 1-based position in row, column order."""
    cells = _xw(spark, tables_dir).cells
    return with_position(cells, ["i", "j"], "pos").select("pos", "i", "j", "value")


def mtx_format_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of W divided by 16, as tab-separated ``C`` lines with ``%.3f``."""
    w = M.scale(matrix(spark, tables_dir, "W"), 1.0 / 16.0)
    return format_cells(w.cells, "C", "%.3f").select("i", "j", "line")


def mtx_drop_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of X shifted by -1.25, with zero, near-zero and NaN ones removed."""
    cells = load(spark, tables_dir, "mtx_cells").where(F.col("mtx") == "X")
    shifted = cells.select("i", "j", (F.col("value") - F.lit(1.25)).alias("value"))
    return M.drop_zeros(shifted)


def mtx_dedupe_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per (matrix, row, column): the greatest non-NaN one."""
    return M.dedupe_cells(load(spark, tables_dir, "mtx_cells"), ["mtx"]).select("mtx", "i", "j", "value")


def mtx_sum_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the non-NaN values given for each (matrix, row, column)."""
    return M.sum_cells(load(spark, tables_dir, "mtx_cells"), ["mtx"]).select("mtx", "i", "j", "value")


def mtx_split_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of X and W assigned to the left or right operand by tag letter."""
    cells = load(spark, tables_dir, "mtx_cells").where(F.col("mtx").isin("X", "W"))
    sides, _ = M.split_by_tag(cells, TAGS)
    return sides


def validate_entries(cells: DataFrame, shapes: DataFrame, tags: str = TAGS) -> DataFrame:
    """Entries failing a check, with the first failing reason.

    Checks in order: the matrix is declared, the indices lie inside its
    shape, the value is not NaN, the tag is one of ``tags``.
    """
    s = shapes.select("mtx", "n_rows", "n_cols")
    joined = cells.join(F.broadcast(s), "mtx", "left")
    inside = (F.col("i") >= 0) & (F.col("i") < F.col("n_rows")) & (F.col("j") >= 0) & (F.col("j") < F.col("n_cols"))
    reason = (
        F.when(F.col("n_rows").isNull(), F.lit("unknown_matrix"))
        .when(~inside, F.lit("index"))
        .when(F.isnan("value"), F.lit("nan"))
        .when(~F.col("tag").isin(*list(tags)), F.lit("tag"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "mtx", "tag", "i", "j", "value", "reason"
    )


def mtx_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored entry that fails a shape, value or tag check, with the reason."""
    return validate_entries(load(spark, tables_dir, "mtx_cells"), load(spark, tables_dir, "mtx_shapes"))


def mtx_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gram matrix of X: its transpose times itself."""
    return gram(matrix(spark, tables_dir, "X")).cells


def mtx_xty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transpose of X times its label column Y."""
    x, y = matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "Y")
    return M.multiply(M.transpose(x), y).cells


def mtx_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transpose of X times X times W, grouped in the cheapest order."""
    x, w = matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "W")
    return M.chain([M.transpose(x), x, w]).cells


def mtx_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eighth power of the square matrix S."""
    return M.power(matrix(spark, tables_dir, "S"), 8).cells


def mtx_zero_operand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """W times the entry-less E: no cells, and the result directory keeps its shape."""
    c = M.multiply(matrix(spark, tables_dir, "W"), matrix(spark, tables_dir, "E"))
    write_matrix(c, work_path(spark, "zero-operand"), "C", "%.3f")
    return c.cells


def mtx_product_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """X times W in single precision, each cell within 2e-7 of its term sum."""
    return M.multiply_float32(matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "W")).cells


def mtx_product_sampled(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Unbiased estimate of X times W from a norm-weighted sample of inner indices."""
    x, w = matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "W")
    return M.multiply_sampled(x, w, samples=max(1, int(x.n_cols * share)), seed=7).cells


def mtx_text_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """X times W written as a matrix directory (tag Z, ``%.6f``, 3 files), read back."""
    path = work_path(spark, "product-text")
    write_matrix(_xw(spark, tables_dir), path, "Z", "%.6f", num_files=3)
    back = read_lines(spark, path)
    kind = F.when(F.col("file_path").rlike(r"/size$"), F.lit("size")).otherwise(F.lit("data"))
    return back.where(F.col("line") != "").select(kind.alias("kind"), "line")


def mtx_write_read_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """X transposed times X W as written with ``%.3f`` and read back."""
    path = work_path(spark, "product-readback")
    write_matrix(_xw(spark, tables_dir), path, "C", "%.3f")
    c = read_matrix_dir(spark, path, tag="C")
    return M.multiply(M.transpose(matrix(spark, tables_dir, "X")), c).cells


def mtx_power_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest eigenvalue and unit eigenvector of X's Gram matrix."""
    res = L.top_eigenpair(matrix(spark, tables_dir, "X"))
    return res.vector.select("j", "v", F.lit(res.value).alias("lambda"))


def mtx_least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge-regularised weights fitting X w to the labels Y."""
    res = L.ridge_least_squares(matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "Y"), ridge=1.0)
    return res.weights.select("j", "w")


def mtx_least_squares_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ridge fit of X w to Y ended: its objective value and number of passes."""
    res = L.ridge_least_squares(matrix(spark, tables_dir, "X"), matrix(spark, tables_dir, "Y"), ridge=1.0)
    return spark.createDataFrame([(res.objective, res.passes)], "objective double, passes bigint")


def mtx_unknown_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entries whose tag names neither the left nor the right operand."""
    tag = F.coalesce("tag", F.lit(""))
    return load(spark, tables_dir, "mtx_cells").where(~tag.isin(*TAGS[:2])).select("mtx", "tag", "i", "j", "value")


def mtx_similar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten columns of X that are most like each of its columns."""
    return similar_columns(matrix(spark, tables_dir, "X"), 10)


def mtx_cheapest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest way between every two nodes of the network whose link costs S holds."""
    return cheapest_paths(matrix(spark, tables_dir, "S"))
