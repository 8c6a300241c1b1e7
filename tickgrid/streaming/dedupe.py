"""Drop repeated and re-delivered trade records from a live feed.

Within a micro-batch the first delivery of each deal is chosen exactly
(least ``arrived``, then ``source_file``, then the other columns); deals that an
earlier batch emitted within ``keep_days`` of arrival are left out by an anti-join
with the stored output, of which only those days are read. A replayed batch after a
restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickgrid.operators import trades as TR
from tickgrid.sources.store import BatchTable
from tickgrid.streaming.candles import trade_stream
from tickgrid.streaming.runner import run_available


def stream_first_deliveries(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    store_path: str,
    files_per_batch: int = 1,
    keep_days: int = 1,
    stop_after_batches: int | None = None,
) -> BatchTable:
    """Emit each deal once, at its first delivery, into ``store_path``."""
    records = trade_stream(spark, source, schema, files_per_batch)
    store = BatchTable(spark, store_path, schema, lambda rows: TR.first_delivery(rows.drop("batch")))

    def sink(df: DataFrame, epoch: int) -> None:
        since = df.agg(F.timestamp_add("DAY", F.lit(-keep_days), F.min("arrived"))).first()[0]
        recent = store.rows()
        if since is not None:
            recent = recent.where(F.col("arrived") >= F.lit(since).cast("timestamp_ntz"))
        store.add(f"{epoch:010d}", TR.first_delivery(df).join(recent.select("deal_id"), "deal_id", "left_anti"))

    run_available(records, sink, checkpoint, "append", stop_after_batches)
    return store
