"""Candle and trade reports over the ``ticks`` table.

``ticks`` rows are trade records as delivered: a row with a null price is
not a trade, symbols are compared exactly as stored, and repeated rows do not
change any candle (every candle field is a min or max).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.operators import candles as C
from tickgrid.operators import matrix as M
from tickgrid.operators import trades as T
from tickgrid.operators.ordering import with_dense_rank, with_position, with_prefix_sum
from tickgrid.plans.tables import load
from tickgrid.session import materialize, work_path
from tickgrid.sources.candle_files import write_candles

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def trades_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four trade columns of ``ticks``."""
    return T.to_trades(load(spark, tables_dir, "ticks"))


def _candles(spark, tables_dir, **kw) -> DataFrame:
    return C.build_candles(trades_of(spark, tables_dir), **kw)


def tick_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``symbol, ts, price, deal_id`` of every ticks row."""
    return trades_of(spark, tables_dir)


def _ticks4(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir, "ticks").select("deal_id", "symbol", "moment", "price")


def tick_filter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks whose symbol fully matches the quoted pattern ``"[A-Z]{2}[HMUZ]0"``."""
    return T.filter_symbols(_ticks4(spark, tables_dir), '"[A-Z]{2}[HMUZ]0"')


def tick_filter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks dated from 2019-12-01 up to, not including, 2020-01-15."""
    return T.filter_dates(_ticks4(spark, tables_dir), "20191201", "20200115", col="moment")


def tick_filter_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks with a time of day from 10:30 up to, not including, 14:15."""
    return T.filter_session(_ticks4(spark, tables_dir), "1030", "1415", col="moment")


def tick_assign_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticks row labelled with its seven-minute candle start."""
    return T.assign_candle(_ticks4(spark, tables_dir), 420000, col="moment", out="candle_start")


def tick_late_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that arrived after their five-minute candle closed, and by how much."""
    return T.late_report(load(spark, tables_dir, "ticks"), 300000)


def tick_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per deal: its first delivery."""
    return T.first_delivery(load(spark, tables_dir, "ticks"))


def candle_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLC per symbol over all trades, no filter."""
    return _candles(
        spark, tables_dir, width_ms=HOUR_MS, securities=None, date_from=None, date_to=None,
        time_from="0000", time_to="2400",
    )


def candle_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candle query with the job's defaults (five minutes, 10:00-23:00, before 2020)."""
    return _candles(spark, tables_dir)


def hourly_session_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles of the 10:00-18:00 session over all dates."""
    return _candles(
        spark, tables_dir, width_ms=HOUR_MS, date_from=None, date_to=None,
        time_from="1000", time_to="1800",
    )


def candle_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly session candles with their 1-based output position."""
    c = hourly_session_candles(spark, tables_dir)
    return with_position(c, ["symbol", "moment"], "pos").select("pos", *C.CANDLE_COLUMNS)


def candle_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly session candles rendered as the job's text lines."""
    return C.format_line(hourly_session_candles(spark, tables_dir)).select("symbol", "moment", "line")


def candle_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candle per symbol and day over all hours."""
    return _candles(
        spark, tables_dir, width_ms=DAY_MS, date_from=None, date_to=None,
        time_from="0000", time_to="2400",
    )


def candle_evening_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-minute evening candles (19:00-23:50) of nearby futures, 10-19 Jan 2020."""
    return _candles(
        spark, tables_dir, width_ms=900000, securities="[A-Z]{2}[HM]0",
        date_from="20200110", date_to="20200120", time_from="1900", time_to="2350",
    )


def candle_spread_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute session candles of calendar spreads (symbols with a dash)."""
    return _candles(
        spark, tables_dir, width_ms=300000, securities='".*-.*"', date_from=None, date_to=None,
        time_from="1000", time_to="1800",
    )


def candle_unaligned_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-minute candles over 09:30-14:15, keeping the partial edge candles."""
    return _candles(
        spark, tables_dir, width_ms=420000, securities=".*0", date_from="20191201",
        date_to="20200201", time_from="0930", time_to="1415",
    )


def candle_multi_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles of 1, 5, 15, 60 minutes and one day, from one aggregation of trades."""
    return C.multi_width(
        trades_of(spark, tables_dir), [60000, 300000, 900000, HOUR_MS, DAY_MS],
        securities=".*", time_from="1000", time_to="1800",
    )


def candle_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly session candles combined from five-minute candles."""
    five = C.build_partials(
        trades_of(spark, tables_dir), 300000, securities=".*", time_from="1000", time_to="1800"
    )
    return C.finish(C.rollup(five, HOUR_MS))


def candle_hot_symbol_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute candles of the most traded symbol on 11 Nov 2019, written to ten files."""
    ticks = load(spark, tables_dir, "ticks")
    top = (
        ticks.groupBy("symbol").count()
        .orderBy(F.desc("count"), F.asc("symbol"))
        .select("symbol").first()
    )
    trades = T.to_trades(ticks)
    if top is None:
        trades = trades.where(F.lit(False))
    else:
        trades = trades.where(F.col("symbol") == F.lit(top[0]))
    out = C.build_candles(
        trades, width_ms=300000, securities=None, date_from="20191111", date_to="20191112",
        time_from="1000", time_to="2300",
    )
    write_candles(out, work_path(spark, "hot-symbol-candles"), num_files=10)
    return out


def candle_late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute candles changed by records that arrived over a minute after the candle ended."""
    ticks = load(spark, tables_dir, "ticks")
    trades = ticks.select("symbol", F.col("moment").alias("ts"), "price", "deal_id", "arrived")
    return C.late_revisions(trades, 300000, 60000, securities=".*", time_from="1000", time_to="2300")


def symbol_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols ranked by their number of distinct deals."""
    ticks = load(spark, tables_dir, "ticks")
    per = ticks.groupBy("symbol").agg(
        F.countDistinct(F.when(F.col("price").isNotNull(), F.col("deal_id"))).alias("n_deals"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    total = ticks.where(F.col("price").isNotNull()).select("deal_id").distinct().count()
    share = F.col("n_deals") / F.lit(float(total)) if total else F.lit(None).cast("double")
    ranked = with_position(per, [F.desc("n_deals"), F.asc("symbol")], "rank")
    return ranked.select(
        "symbol",
        F.col("n_deals").cast("bigint"),
        F.col("n_rows").cast("bigint"),
        share.cast("double").alias("share"),
        F.col("rank").cast("int"),
    )


def liquidity_file_plan(spark: SparkSession, tables_dir: str, files: int = 10) -> DataFrame:
    """Symbols assigned to output files so that no file is much above its share.

    Symbols are laid end to end in order of load; a symbol goes to the file
    whose share of the total holds the symbol's starting offset. A file then
    carries at most ``total / files`` plus one symbol's load.
    """
    ticks = load(spark, tables_dir, "ticks")
    loads = ticks.where(F.col("price").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("load"))
    total = loads.agg(F.sum("load")).first()[0] or 0
    placed = with_prefix_sum(loads, [F.desc("load"), F.asc("symbol")], "load", "start")
    file_no = F.least(
        F.lit(files - 1), F.floor(F.col("start") * F.lit(files) / F.lit(max(total, 1)))
    ).cast("int")
    return placed.select("symbol", file_no.alias("file_no"))


def close_matrix(spark: SparkSession, tables_dir: str) -> M.Matrix:
    """Hourly session closes as a symbol-by-hour matrix (dense ranks as indices)."""
    c = hourly_session_candles(spark, tables_dir).select("symbol", "moment", "close")
    c = with_dense_rank(c, "symbol", "i")
    c = with_dense_rank(c, "moment", "j")
    cells = c.select(F.col("i").cast("bigint"), F.col("j").cast("bigint"), F.col("close").alias("value"))
    cells = materialize(cells)
    dims = cells.agg(F.max("i"), F.max("j")).first()
    n_rows = (dims[0] + 1) if dims[0] is not None else 0
    n_cols = (dims[1] + 1) if dims[1] is not None else 0
    return M.Matrix(cells, int(n_rows), int(n_cols))


def candle_close_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly closing prices as coordinate cells ``(symbol rank, hour rank, close)``."""
    return close_matrix(spark, tables_dir).cells


def candle_close_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-movement of symbols: the close matrix times its transpose."""
    m = close_matrix(spark, tables_dir)
    return M.multiply(m, M.transpose(m)).cells
