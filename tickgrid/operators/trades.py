"""Trade table operators.

A trade table has the columns ``symbol string, ts timestamp_ntz, price
double, deal_id bigint``. Filters are plain predicates on the bare columns,
so Catalyst pushes the date range into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.functions.text import full_match, strip_quotes
from tickgrid.functions.timefmt import (
    bucket_start,
    day_start,
    minute_of_day,
    ms_of_day,
    parse_hhmm,
    parse_yyyymmdd,
)

TRADE_COLUMNS = ["symbol", "ts", "price", "deal_id"]

# Defaults of the candle job's configuration keys.
DEFAULT_WIDTH_MS = 300000
DEFAULT_SECURITIES = ".*"
DEFAULT_DATE_FROM = "19000101"
DEFAULT_DATE_TO = "20200101"
DEFAULT_TIME_FROM = "1000"
DEFAULT_TIME_TO = "2300"


def to_trades(
    df: DataFrame,
    symbol: str = "symbol",
    ts: str = "moment",
    price: str = "price",
    deal_id: str = "deal_id",
) -> DataFrame:
    """Select, rename and type the four trade columns of a wider table."""
    return df.select(
        F.col(symbol).cast("string").alias("symbol"),
        F.col(ts).cast("timestamp_ntz").alias("ts"),
        F.col(price).cast("double").alias("price"),
        F.col(deal_id).cast("bigint").alias("deal_id"),
    )


def priced(trades: DataFrame, price: str = "price") -> DataFrame:
    """Keep rows that are trades: those with a price."""
    return trades.where(F.col(price).isNotNull())


def filter_symbols(trades: DataFrame, securities: str = DEFAULT_SECURITIES, col: str = "symbol") -> DataFrame:
    """Keep symbols that fully match the pattern, quotes around it removed."""
    pattern = strip_quotes(securities)
    return trades.where(full_match(F.col(col), pattern))


def filter_dates(
    trades: DataFrame,
    date_from: str | None = DEFAULT_DATE_FROM,
    date_to: str | None = DEFAULT_DATE_TO,
    col: str = "ts",
) -> DataFrame:
    """Keep ``date_from <= date(ts) < date_to`` (``yyyyMMdd`` bounds; None leaves a side open)."""
    return trades.where(in_dates(F.col(col), date_from, date_to))


def in_dates(ts: Column, date_from: str | None, date_to: str | None) -> Column:
    """The condition of :func:`filter_dates`."""
    cond = ts.isNotNull()
    if date_from is not None:
        cond = cond & (ts >= F.lit(parse_yyyymmdd(date_from, "date_from")).cast("timestamp_ntz"))
    if date_to is not None:
        cond = cond & (ts < F.lit(parse_yyyymmdd(date_to, "date_to")).cast("timestamp_ntz"))
    return cond


def filter_session(
    trades: DataFrame,
    time_from: str = DEFAULT_TIME_FROM,
    time_to: str = DEFAULT_TIME_TO,
    col: str = "ts",
) -> DataFrame:
    """Keep trades with ``time_from <= HHmm < time_to`` on every day.

    The session never wraps past midnight: ``time_from >= time_to`` keeps
    nothing.
    """
    lo = parse_hhmm(time_from, "time_from")
    hi = parse_hhmm(time_to, "time_to")
    if lo >= hi:
        return trades.where(F.lit(False))
    if lo == 0 and hi == 24 * 60:
        return trades
    m = minute_of_day(F.col(col))
    return trades.where((m >= lo) & (m < hi))


def assign_candle(
    trades: DataFrame, width_ms: int = DEFAULT_WIDTH_MS, col: str = "ts", out: str = "moment"
) -> DataFrame:
    """Add ``out``, the start of the trade's candle counted from its midnight."""
    return trades.withColumn(out, bucket_start(F.col(col), int(width_ms)))


def late_report(ticks: DataFrame, width_ms: int = 300000) -> DataFrame:
    """Rows that reached the store after their candle had closed.

    A candle of width ``width_ms`` ends at ``midnight + (floor(ms / width) + 1)
    * width``; ``lateness_ms`` is the whole milliseconds from that end to
    ``arrived``, rounded down.
    """
    m = F.col("moment")
    end = F.timestamp_add(
        "MILLISECOND",
        (F.floor(ms_of_day(m) / F.lit(width_ms)) + 1) * F.lit(width_ms),
        day_start(m),
    )
    return (
        ticks.withColumn("__end", end)
        .where(F.col("arrived") > F.col("__end"))
        .select(
            "deal_id",
            "symbol",
            "moment",
            "arrived",
            "source_file",
            F.floor(F.timestamp_diff("MICROSECOND", F.col("__end"), F.col("arrived")) / 1000)
            .cast("bigint")
            .alias("lateness_ms"),
        )
    )


def first_delivery(ticks: DataFrame, key: str = "deal_id") -> DataFrame:
    """One row per deal: the earliest delivery.

    Order: least ``arrived``, then least ``source_file``, then the remaining
    columns in table order, least first with nulls last. The choice is a
    ``min`` over a struct, so it combines map-side and a deal delivered many
    times never gathers in one task.
    """
    return _pick(ticks, key, latest=False)


def latest_delivery(ticks: DataFrame, key: str = "deal_id") -> DataFrame:
    """One row per deal: the latest delivery.

    Order: greatest ``arrived``, then greatest ``source_file``, then the
    remaining columns greatest first with nulls first.
    """
    return _pick(ticks, key, latest=True)


def _pick(ticks: DataFrame, key: str, latest: bool) -> DataFrame:
    cols = ticks.columns
    lead = ["arrived", "source_file"]
    rest = [c for c in cols if c not in lead and c != key]
    # A null is greater than any value: last for the least row, first for the
    # greatest. Only a missing arrival time never makes a row the latest.
    # The key holds every column once, so it is also the row that is returned.
    parts = [(F.col("arrived").isNotNull() if latest else F.col("arrived").isNull()).alias("__0"), F.col("arrived")]
    for n, c in enumerate(["source_file", *rest], 1):
        parts += [F.col(c).isNull().alias(f"__{n}"), F.col(c)]
    agg = F.max(F.struct(*parts)) if latest else F.min(F.struct(*parts))
    return ticks.groupBy(key).agg(agg.alias("__best")).select(
        *[F.col(c) if c == key else F.col("__best")[c].alias(c) for c in cols]
    )
