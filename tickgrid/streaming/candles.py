"""Candles maintained while trade records stream in.

``stream_candles`` reduces each micro-batch to partials of the candles it touches
and adds them to a stored table; no record is too late and no state is kept.
``stream_closed_candles`` closes a candle a fixed lateness after its
end, counted in arrival time: trades that arrive later are ignored (and
counted), each candle is emitted once, and state is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickgrid.operators import candles as C
from tickgrid.operators import trades as TR
from tickgrid.plans.incremental import candle_store
from tickgrid.sources.store import BatchTable
from tickgrid.streaming.runner import run_available

_EPOCH = dt.datetime(1970, 1, 1)


def _as_instant(ts_ntz):
    """A zone-free ``timestamp`` with the same clock reading, for watermarks."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts_ntz)
    return F.timestamp_micros(micros)


def trade_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Trade records of a folder of Parquet files, in file arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def stream_candles(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    store_path: str,
    width_ms: int = 300000,
    securities: str = ".*",
    time_from: str = "1000",
    time_to: str = "2300",
    files_per_batch: int = 1,
    stop_after_batches: int | None = None,
) -> BatchTable:
    """Candles kept current in ``store_path`` as record files arrive in ``source``."""
    records = trade_stream(spark, source, schema, files_per_batch)
    trades = records.select("symbol", F.col("moment").alias("ts"), "price", "deal_id")
    kept = C.select_trades(trades, securities, None, None, time_from, time_to)
    store = candle_store(spark, store_path)

    def sink(df: DataFrame, epoch: int) -> None:
        store.add(f"{epoch:010d}", C.partials(TR.assign_candle(df, width_ms)))

    run_available(kept, sink, checkpoint, "append", stop_after_batches)
    return store


_COUNT_SCHEMA = T.StructType(
    [T.StructField("batch_date", T.DateType()), T.StructField("n_counted", T.LongType()),
     T.StructField("n_late", T.LongType())]
)


def stream_late_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    store_path: str,
    width_ms: int = 300000,
    lateness_ms: int = 600000,
    securities: str = ".*",
    time_from: str = "1000",
    time_to: str = "2300",
    files_per_batch: int = 1,
    stop_after_batches: int | None = None,
) -> BatchTable:
    """Counted and late trades of each arrival date, kept current as files arrive.

    A trade is late if it arrived ``lateness_ms`` after its candle's end or
    later. That depends on the record alone, so it is counted before any
    aggregation and no watermark can hide it. Records without a trade or of a
    date without trades count as 0; those without an arrival time are left out.
    """
    records = trade_stream(spark, source, schema, files_per_batch)
    trades = TR.assign_candle(records.select("symbol", F.col("moment").alias("ts"), "price", "arrived"), width_ms)
    trade = F.coalesce(C.trade_condition(securities, None, None, time_from, time_to), F.lit(False))
    late = F.col("arrived") >= F.timestamp_add("MILLISECOND", F.lit(width_ms + lateness_ms), F.col("moment"))
    marked = trades.where("arrived IS NOT NULL").select(
        F.to_date("arrived").alias("batch_date"),
        (trade & ~late).cast("long").alias("n_counted"),
        (trade & late).cast("long").alias("n_late"),
    )
    names = ("n_counted", "n_late")

    def total(rows: DataFrame) -> DataFrame:
        once = rows.groupBy("batch", "batch_date").agg(*[F.max(c).alias(c) for c in names])
        return once.groupBy("batch_date").agg(*[F.sum(c).alias(c) for c in names])

    store = BatchTable(spark, store_path, _COUNT_SCHEMA, total)

    def sink(df: DataFrame, epoch: int) -> None:
        store.add(f"{epoch:010d}", df.groupBy("batch_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]))

    run_available(marked, sink, checkpoint, "append", stop_after_batches)
    return store


def stream_closed_candles(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    store_path: str,
    width_ms: int = 300000,
    lateness_ms: int = 600000,
    securities: str = ".*",
    time_from: str = "1000",
    time_to: str = "2300",
    files_per_batch: int = 1,
    clock_skew_ms: int = 60000,
) -> tuple[BatchTable, BatchTable]:
    """Candles that close ``lateness_ms`` after their end, emitted once each.

    A trade counts only if it arrived before its candle's end plus
    ``lateness_ms``. The watermark runs on the candle's closing time with a
    delay of one width plus the lateness (and ``clock_skew_ms``): since
    records arrive in order and after they happen, no counted trade is ever
    behind the watermark, while a candle's state is dropped once every
    record that could still count for it has been seen.

    Returns the candle store and the store of :func:`stream_late_counts`, which
    reads the same files with its own progress.
    """
    records = trade_stream(spark, source, schema, files_per_batch)
    trades = records.select("symbol", F.col("moment").alias("ts"), "price", "deal_id", "arrived")
    # Event time advances with every record, trade or not, so the watermark
    # is set before the trade filters.
    b = TR.assign_candle(trades, width_ms)
    close_at = F.timestamp_add("MILLISECOND", F.lit(width_ms + lateness_ms), F.col("moment"))
    b = b.withColumn("close_at", _as_instant(close_at)).withColumn(
        "on_time", F.col("arrived") < close_at
    )
    delay = width_ms + lateness_ms + clock_skew_ms
    k = F.struct(F.col("ts").alias("ts"), F.col("deal_id").alias("deal_id"), F.col("price").alias("price"))
    # The filters are conditions inside the aggregates, not a filter: Spark
    # would push a filter below the watermark, and records that are not
    # trades must still move event time forward.
    trade = C.trade_condition(securities, None, None, time_from, time_to)
    ok = trade & F.col("on_time")
    marked = b.withWatermark("close_at", f"{delay} milliseconds")
    agg = (
        marked.groupBy("symbol", "moment", "close_at")
        .agg(
            F.min(F.when(ok, k)).alias("open_key"),
            F.max(F.when(ok, k)).alias("close_key"),
            F.max(F.when(ok, F.col("price"))).alias("high"),
            F.min(F.when(ok, F.col("price"))).alias("low"),
        )
    )
    store = candle_store(spark, store_path)

    def sink(df: DataFrame, epoch: int) -> None:
        counted = df.where(F.col("open_key").isNotNull()).select(*C.PARTIAL_COLUMNS)
        store.add(f"{epoch:010d}", counted)

    run_available(agg, sink, checkpoint, "append")
    # A rerun on the same progress runs the batch with no new data that
    # emits candles closed by the last batch's watermark.
    run_available(agg, sink, checkpoint, "append")
    late = stream_late_counts(
        spark, source, schema, f"{checkpoint}-late", f"{store_path}-late", width_ms, lateness_ms,
        securities, time_from, time_to, files_per_batch,
    )
    return store, late
