"""Series of the ``ticks`` table: regular, overlapping and continuous candles, bases, bursts, quantiles.

Rows without a price are not trades and symbols are compared as stored. Repeated
rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.operators import candles as C
from tickgrid.operators import series as S
from tickgrid.plans.candle_reports import HOUR_MS, trades_of
from tickgrid.session import write_once

FIVE_MINUTES_MS = 300_000


def candle_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute candles of the 10:00-18:00 session without gaps."""
    candles = C.build_candles(trades_of(spark, tables_dir), FIVE_MINUTES_MS, None, None, None, "1000", "1800")
    return S.fill_gaps(candles, FIVE_MINUTES_MS, "1800")


def candle_continuous_futures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candles of each product's most traded contract of the day before."""
    trades = trades_of(spark, tables_dir).where(F.col("price").isNotNull())
    return S.continuous_futures(trades)


def candle_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour candles of the 10:00-23:00 session that start every five minutes."""
    return S.sliding_candles(S.finite(trades_of(spark, tables_dir)), HOUR_MS, FIVE_MINUTES_MS, "1000", "2300")


def tick_futures_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every futures trade beside the latest price of its product's front contract."""
    return S.futures_basis(trades_of(spark, tables_dir))


def tick_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instrument's trading in bursts at least five minutes apart."""
    return S.trading_bursts(trades_of(spark, tables_dir), FIVE_MINUTES_MS)


def tick_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme and median prices per instrument and day, and over all days from the stored summaries."""
    stored = write_once(S.price_summaries(trades_of(spark, tables_dir)))
    whole = S.merge_summaries(stored, "symbol").withColumn("day", F.lit(None).cast("date"))
    return stored.unionByName(whole).select("symbol", "day", "n_trades", *S.summary_prices([0.01, 0.5, 0.99]))
