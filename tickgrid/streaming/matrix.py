"""A sparse product kept current while the left operand's entries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickgrid.operators.matrix import Matrix
from tickgrid.plans.incremental import ProductMaintainer
from tickgrid.sources.store import BatchTable
from tickgrid.streaming.runner import run_available


def stream_product(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    path: str,
    x_shape: tuple[int, int],
    w: Matrix,
    files_per_batch: int = 1,
    stop_after_batches: int | None = None,
) -> BatchTable:
    """``X x W`` stored under ``path`` while files of X's entries land in ``source``.

    Each micro-batch updates the result rows it touches; a replayed batch is
    skipped, so a restart never counts an entry twice.
    """
    keeper = ProductMaintainer(spark, path, x_shape, w)
    entries = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def sink(df: DataFrame, epoch: int) -> None:
        keeper.apply(f"{epoch:010d}", df)

    run_available(entries, sink, checkpoint, "append", stop_after_batches)
    return keeper.product
