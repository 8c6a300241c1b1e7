"""OHLC candles.

A candle summarises the trades of one symbol in one fixed-width bucket:
open is the price at the least ``(ts, deal_id)``, close the price at the
greatest, high and low the extreme prices. Equal ``(ts, deal_id)`` pairs are
settled by the price itself (least for open, greatest for close), so the
result never depends on row order.

Candles are first built as *partials* that keep the ordering keys of open
and close. Partials combine associatively (min of open key, max of close key,
max high, min low), which is what Spark's partial aggregation does map-side,
and what rollups, incremental merges and streams reuse.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.functions.columns import built_once
from tickgrid.functions.text import format_number
from tickgrid.functions.timefmt import bucket_start, format_moment17
from tickgrid.operators import trades as T

CANDLE_COLUMNS = ["symbol", "moment", "open", "high", "low", "close"]
PARTIAL_COLUMNS = ["symbol", "moment", "open_key", "close_key", "high", "low"]


def _trade_key(ts: str = "ts", deal_id: str = "deal_id", price: str = "price"):
    return F.struct(F.col(ts).alias("ts"), F.col(deal_id).alias("deal_id"), F.col(price).alias("price"))


def partials(bucketed: DataFrame, keys: Sequence[str] = ("symbol", "moment")) -> DataFrame:
    """Candle partials per ``keys`` from trades that carry a bucket column."""
    return bucketed.groupBy(*keys).agg(*_partial_columns())


@built_once
def _partial_columns() -> list[Column]:
    k = _trade_key()
    return [
        F.min(k).alias("open_key"),
        F.max(k).alias("close_key"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    ]


def combine(parts: DataFrame, keys: Sequence[str] = ("symbol", "moment")) -> DataFrame:
    """Merge partials that share ``keys`` into one partial each."""
    return parts.groupBy(*keys).agg(
        F.min("open_key").alias("open_key"),
        F.max("close_key").alias("close_key"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )


def finish(parts: DataFrame, keys: Sequence[str] = ("symbol", "moment")) -> DataFrame:
    """Turn partials into candle rows."""
    return parts.select(
        *keys,
        F.col("open_key.price").alias("open"),
        "high",
        "low",
        F.col("close_key.price").alias("close"),
    )


def ohlc(bucketed: DataFrame, keys: Sequence[str] = ("symbol", "moment")) -> DataFrame:
    """OHLC per ``keys`` from trades with a bucket column (``moment``)."""
    return finish(partials(bucketed, keys), keys)


def trade_condition(
    securities: str | None = T.DEFAULT_SECURITIES,
    date_from: str | None = T.DEFAULT_DATE_FROM,
    date_to: str | None = T.DEFAULT_DATE_TO,
    time_from: str = T.DEFAULT_TIME_FROM,
    time_to: str = T.DEFAULT_TIME_TO,
):
    """The candle job's filters as one boolean column over ``symbol, ts, price``."""
    from tickgrid.functions.text import full_match, strip_quotes
    from tickgrid.functions.timefmt import minute_of_day, parse_hhmm

    cond = F.col("price").isNotNull()
    if date_from is not None or date_to is not None:
        cond = cond & T.in_dates(F.col("ts"), date_from, date_to)
    lo_t, hi_t = parse_hhmm(time_from, "time_from"), parse_hhmm(time_to, "time_to")
    if lo_t >= hi_t:
        cond = cond & F.lit(False)
    elif not (lo_t == 0 and hi_t == 24 * 60):
        m = minute_of_day(F.col("ts"))
        cond = cond & (m >= lo_t) & (m < hi_t)
    if securities is not None:
        cond = cond & full_match(F.col("symbol"), strip_quotes(securities))
    return cond


def select_trades(
    trades: DataFrame,
    securities: str | None = T.DEFAULT_SECURITIES,
    date_from: str | None = T.DEFAULT_DATE_FROM,
    date_to: str | None = T.DEFAULT_DATE_TO,
    time_from: str = T.DEFAULT_TIME_FROM,
    time_to: str = T.DEFAULT_TIME_TO,
) -> DataFrame:
    """Apply the candle job's three filters to priced trades.

    ``date_from``/``date_to`` of ``None`` leave that side of the range open;
    ``securities`` of ``None`` keeps every symbol.
    """
    out = T.priced(trades)
    if date_from is not None or date_to is not None:
        out = T.filter_dates(out, date_from, date_to)
    out = T.filter_session(out, time_from, time_to)
    if securities is not None:
        out = T.filter_symbols(out, securities)
    return out


def build_candles(
    trades: DataFrame,
    width_ms: int = T.DEFAULT_WIDTH_MS,
    securities: str | None = T.DEFAULT_SECURITIES,
    date_from: str | None = T.DEFAULT_DATE_FROM,
    date_to: str | None = T.DEFAULT_DATE_TO,
    time_from: str = T.DEFAULT_TIME_FROM,
    time_to: str = T.DEFAULT_TIME_TO,
) -> DataFrame:
    """The candle query: filter, bucket and aggregate in one lazy plan.

    Plans as scan -> filter -> partial aggregate -> one exchange on
    ``(symbol, moment)`` -> final aggregate. A symbol holding a large share of
    the trades is spread over its buckets and pre-combined before the shuffle.
    """
    kept = select_trades(trades, securities, date_from, date_to, time_from, time_to)
    return ohlc(T.assign_candle(kept, width_ms))


def build_partials(
    trades: DataFrame,
    width_ms: int,
    securities: str = T.DEFAULT_SECURITIES,
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str = "0000",
    time_to: str = "2400",
) -> DataFrame:
    """Candle partials with the same filters as :func:`build_candles`."""
    kept = select_trades(trades, securities, date_from, date_to, time_from, time_to)
    return partials(T.assign_candle(kept, width_ms))


def rollup(parts: DataFrame, width_ms: int) -> DataFrame:
    """Combine partials of a finer width into partials of ``width_ms``.

    Valid when the finer width divides ``width_ms``: each fine bucket then lies
    inside one coarse bucket.
    """
    return combine(parts.withColumn("moment", bucket_start(F.col("moment"), width_ms)))


def multi_width(
    trades: DataFrame,
    widths_ms: Sequence[int],
    securities: str = T.DEFAULT_SECURITIES,
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str = "0000",
    time_to: str = "2400",
) -> DataFrame:
    """Candles of several widths from one read of the trades.

    Trades are aggregated once at the greatest common divisor of the widths
    and the partials are checkpointed; every width is then a rollup of those
    partials, so the trade table is scanned and shuffled once.
    """
    from tickgrid.session import materialize

    widths = [int(w) for w in widths_ms]
    g = reduce(math.gcd, widths)
    base = materialize(build_partials(trades, g, securities, date_from, date_to, time_from, time_to))
    outs = []
    for w in widths:
        parts = base if w == g else rollup(base, w)
        outs.append(finish(parts).select(F.lit(w).cast("bigint").alias("width_ms"), *CANDLE_COLUMNS))
    return reduce(DataFrame.unionByName, outs)


def late_revisions(
    trades_with_arrival: DataFrame,
    width_ms: int = 300000,
    grace_ms: int = 60000,
    securities: str = T.DEFAULT_SECURITIES,
    time_from: str = "1000",
    time_to: str = "2300",
) -> DataFrame:
    """Candles whose prices changed because of records that arrived late.

    The on-time candle uses only trades with ``arrived < candle end +
    grace_ms``; both versions come out of one aggregation with conditional
    aggregates. A row is returned when the on-time candle is missing or
    differs in any price.
    """
    kept = select_trades(trades_with_arrival, securities, None, None, time_from, time_to)
    b = T.assign_candle(kept, width_ms)
    deadline = F.timestamp_add("MILLISECOND", F.lit(width_ms + grace_ms), F.col("moment"))
    on_time = F.col("arrived") < deadline
    k = _trade_key()
    agg = b.groupBy("symbol", "moment").agg(
        F.min(k).alias("ok"),
        F.max(k).alias("ck"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.min(F.when(on_time, k)).alias("t_ok"),
        F.max(F.when(on_time, k)).alias("t_ck"),
        F.max(F.when(on_time, F.col("price"))).alias("ontime_high"),
        F.min(F.when(on_time, F.col("price"))).alias("ontime_low"),
    )
    out = agg.select(
        "symbol",
        "moment",
        F.col("ok.price").alias("open"),
        "high",
        "low",
        F.col("ck.price").alias("close"),
        F.col("t_ok.price").alias("ontime_open"),
        "ontime_high",
        "ontime_low",
        F.col("t_ck.price").alias("ontime_close"),
        F.col("t_ok").isNull().alias("__missing"),
    )
    same = (
        F.col("open").eqNullSafe(F.col("ontime_open"))
        & F.col("high").eqNullSafe(F.col("ontime_high"))
        & F.col("low").eqNullSafe(F.col("ontime_low"))
        & F.col("close").eqNullSafe(F.col("ontime_close"))
    )
    return out.where(F.col("__missing") | ~same).drop("__missing")


def format_line(candles: DataFrame) -> DataFrame:
    """Add ``line``: ``SYMBOL,MOMENT,OPEN,HIGH,LOW,CLOSE`` as the job writes it.

    The start is 17 digits and each price has one decimal, rounded half away
    from zero, with a ``.`` point.
    """
    line = F.concat_ws(
        ",",
        F.col("symbol"),
        format_moment17(F.col("moment")),
        *[format_number(F.col(c), "%.1f") for c in ("open", "high", "low", "close")],
    )
    return candles.withColumn("line", line)


def sort_candles(candles: DataFrame, num_files: int | None = None) -> DataFrame:
    """Candles in output order: by symbol (binary), then start time.

    With ``num_files`` the order holds within each of that many range
    partitions, which ascend across partitions: the layout of sorted output
    files, without a single-task global sort.
    """
    if num_files is None:
        return candles.orderBy("symbol", "moment")
    return candles.repartitionByRange(int(num_files), "symbol", "moment").sortWithinPartitions(
        "symbol", "moment"
    )
