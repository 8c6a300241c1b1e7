"""Series that are built from trades and candles beyond fixed buckets.

Regular candles without gaps, overlapping candles, one series per futures
product, prices joined as of a trade, bursts of trading and mergeable price
summaries. Trades are reduced to partials per instrument and short bucket before
anything is ordered, so no window ever holds an instrument's trades: it holds
its buckets of a day, or its trades of one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrid.functions.timefmt import bucket_start, day_start, ms_of_day, parse_hhmm
from tickgrid.operators import candles as C
from tickgrid.operators.joins import join_small
from tickgrid.session import materialize

MINUTE_MS = 60_000
#: Futures codes: two letters of the product, a month letter and a digit of the year.
CONTRACT = "[A-Z]{2}[FGHJKMNQUVXZ][0-9]"
#: Size of the stored price summaries. Their rank error is about 0.13 % with a
#: confidence of 99 %, and falls in proportion to the size.
SUMMARY_SIZE = 4096
#: Trades that one task may put in order or compare at once, on average.
TASK_ROWS = 1_000_000


def finite(trades: DataFrame) -> DataFrame:
    """Keep trades whose price is a finite number."""
    return trades.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") != float("inf")))


def _spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as ``n_rows`` need, so that none grows with the table."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-n_rows // TASK_ROWS)), *keys)


def _later(ts: Column, ms: Column) -> Column:
    return F.timestamp_add("MILLISECOND", ms, ts)


def fill_gaps(candles: DataFrame, width_ms: int, time_to: str) -> DataFrame:
    """Candles as a regular series, with ``filled`` true where the last close is repeated.

    A symbol's series of a day runs from its first candle to the last bucket that
    starts before ``time_to``; nothing is carried over midnight. Each candle is
    repeated up to the next one of its symbol and day, so the only window holds
    one day's candles of one symbol.
    """
    last = (parse_hhmm(time_to) * MINUTE_MS - 1) // width_ms * width_ms
    day = Window.partitionBy("symbol", F.to_date("moment")).orderBy("moment")
    until = F.coalesce(ms_of_day(F.lead("moment").over(day)) - width_ms, F.lit(last))
    own = ms_of_day(F.col("moment"))
    # A candle that starts after the session's last bucket stands for itself alone.
    steps = F.greatest(F.floor((F.col("until") - own) / width_ms), F.lit(0)).cast("int")
    runs = candles.withColumn("until", until).withColumn("step", F.explode(F.sequence(F.lit(0), steps)))
    filled = F.col("step") > 0
    return runs.select(
        "symbol", _later(F.col("moment"), F.col("step").cast("long") * width_ms).alias("moment"),
        *[F.when(filled, F.col("close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        filled.alias("filled"),
    )


def sliding_candles(
    trades: DataFrame, width_ms: int, step_ms: int, time_from: str, time_to: str
) -> DataFrame:
    """Candles of ``width_ms`` that start anew every ``step_ms`` and lie inside the session.

    Windows start at multiples of the step from midnight. Every trade is combined
    once into a partial of the step's width, and only these partials are repeated
    for the windows that hold them.
    """
    if width_ms % step_ms:
        raise ValueError(f"the step {step_ms} must divide the width {width_ms}")
    lo, hi = parse_hhmm(time_from) * MINUTE_MS, parse_hhmm(time_to) * MINUTE_MS
    parts = C.build_partials(trades, step_ms, None, time_from=time_from, time_to=time_to)
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(width_ms // step_ms - 1)), lambda k: ms_of_day(F.col("moment")) - k * step_ms
    )
    inside = F.filter(starts, lambda s: (s >= lo) & (s + width_ms <= hi))
    spread = parts.withColumn("start", F.explode(inside)).withColumn(
        "moment", _later(day_start(F.col("moment")), F.col("start"))
    )
    return C.finish(C.combine(spread))


def contract_days(trades: DataFrame) -> DataFrame:
    """Daily partials of every futures contract with its product and number of distinct deals.

    The table has one row per contract and day, whatever the number of trades.
    """
    contracts = trades.where(F.col("symbol").rlike(rf"\A{CONTRACT}\z"))
    keys = ["product", "day", "symbol"]
    dated = contracts.select(
        F.substring("symbol", 1, 2).alias("product"), F.to_date("ts").alias("day"), "symbol", "ts", "deal_id", "price"
    )
    # Deals are counted apart, as a distinct count beside them would send every price to a second aggregation.
    once = _spread(dated.select(*keys, "deal_id"), contracts.count(), *keys, "deal_id").distinct()
    deals = once.groupBy(*keys).agg(F.count("deal_id").alias("n_deals"))
    return C.partials(dated, keys).join(deals, keys)


def front_contracts(days: DataFrame) -> DataFrame:
    """Each product's front contract of every day but its first: ``product, day, front``.

    It is the contract with most deals on the product's latest earlier day with
    trades; the least symbol wins a tie.
    """
    leading = days.groupBy("product", "day").agg(
        F.min(F.struct((-F.col("n_deals")).alias("deals"), "symbol"))["symbol"].alias("leader")
    )
    by_day = Window.partitionBy("product").orderBy("day")
    return leading.select("product", "day", F.lag("leader").over(by_day).alias("front")).where(F.col("front").isNotNull())


def continuous_futures(trades: DataFrame) -> DataFrame:
    """Daily candles of each product's front contract; ``rolled`` marks a change of contract.

    Prices are not adjusted. A day on which the front contract did not trade has no row.
    """
    days = materialize(contract_days(trades))
    held = days.join(front_contracts(days).withColumnRenamed("front", "symbol"), ["product", "day", "symbol"])
    series = C.finish(held, ["product", "day", "symbol"])
    before = F.lag("symbol").over(Window.partitionBy("product").orderBy("day"))
    return series.select(
        "product", "day", "symbol", "open", "high", "low", "close",
        F.coalesce(F.col("symbol") != before, F.lit(False)).alias("rolled"),
    )


def futures_basis(trades: DataFrame, bucket_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Every trade outside its product's front contract with that contract's latest earlier price.

    Trades of one product meet in buckets of ``bucket_ms``, sorted by time, and
    each takes the last front price before it. A bucket starts with a row that
    brings the last price of the buckets before it, from one row per bucket, so
    no task holds a whole day of a busy product. Repeated trades count once.
    """
    contracts = finite(trades).where(F.col("symbol").rlike(rf"\A{CONTRACT}\z"))
    fronts = materialize(front_contracts(contract_days(contracts)))
    place = ["product", "day", "bucket"]
    dated = contracts.select(
        F.substring("symbol", 1, 2).alias("product"), F.to_date("ts").alias("day"),
        bucket_start(F.col("ts"), bucket_ms).alias("bucket"), "symbol", "ts", "deal_id", "price",
    ).withColumn("key", F.struct("product", "day"))
    known = join_small(dated, fronts.select(F.struct("product", "day").alias("key"), "front"), "key").drop("key")
    of_front = F.col("symbol") == F.col("front")

    last = known.groupBy(*place, "front").agg(F.max(F.when(of_front, F.struct("ts", "deal_id", "price"))).alias("last"))
    earlier = Window.partitionBy("product", "day").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*place, "front", F.last("last", ignorenulls=True).over(earlier)["price"].alias("front_price"))

    # Among equal times and deals, front trades come last and by price; a repeated trade follows its first copy.
    order = [F.asc_nulls_first("ts"), F.asc_nulls_first("deal_id"), "of_front", "price", "symbol"]
    rows = known.select("*", of_front.alias("of_front"), F.when(of_front, F.col("price")).alias("front_price"))
    rows = _spread(rows.unionByName(carried, allowMissingColumns=True), contracts.count(), *place)
    in_order = Window.partitionBy(*place).orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    trade = F.struct("symbol", "ts", "deal_id", "price")
    found = rows.select(
        "*", F.last("front_price", ignorenulls=True).over(so_far).alias("before"),
        F.lag(trade).over(in_order).eqNullSafe(trade).alias("repeated"),
    ).where(~F.col("of_front") & ~F.col("repeated")).drop("front_price").withColumnRenamed("before", "front_price")
    return found.select(
        "symbol", F.col("ts").alias("moment"), "deal_id", "price", "front", "front_price",
        (F.col("price") - F.col("front_price")).alias("basis"),
    )


def trading_bursts(trades: DataFrame, gap_ms: int) -> DataFrame:
    """Runs of an instrument's trades with less than ``gap_ms`` from each to the next.

    Trades in one bucket as wide as the gap always belong together, so bursts
    follow from the first and last moment of each bucket: an instrument's trades
    are never put in order, and bursts may have any length. Columns: symbol,
    started, ended, n_deals (distinct), open, high, low, close.
    """
    key = F.struct("symbol", "bucket")
    bucketed = finite(trades).withColumn("bucket", bucket_start(F.col("ts"), gap_ms))
    parts = C.partials(bucketed, ["symbol", "bucket"])
    first, last = F.col("open_key.ts"), F.col("close_key.ts")
    by_time = Window.partitionBy("symbol").orderBy("bucket")
    quiet = F.timestamp_diff("MICROSECOND", F.lag(last).over(by_time), first) >= gap_ms * 1000
    started = F.when(F.coalesce(quiet, F.lit(True)), first)
    joined = materialize(
        parts.withColumn("started", started).withColumn("started", F.last("started", ignorenulls=True).over(by_time))
    )
    candles = C.combine(joined, ["symbol", "started"])
    # A deal can recur in several buckets of a burst, so deals are counted once their burst is known.
    deals = bucketed.select("symbol", "bucket", "deal_id").distinct().withColumn("key", key).select("key", "deal_id")
    counted = join_small(deals, joined.select(key.alias("key"), "started"), "key").groupBy(
        F.col("key.symbol").alias("symbol"), "started"
    ).agg(F.countDistinct("deal_id").alias("n_deals"))
    return candles.withColumnRenamed("symbol", "s").withColumnRenamed("started", "t").join(
        counted, F.col("s").eqNullSafe(F.col("symbol")) & (F.col("t") == F.col("started"))
    ).select(
        "symbol", "started", F.col("close_key.ts").alias("ended"), "n_deals",
        F.col("open_key.price").alias("open"), "high", "low", F.col("close_key.price").alias("close"),
    )


def price_summaries(trades: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """A mergeable price summary per instrument and day: ``symbol, day, n_trades, summary``.

    Repeated trades count once. Summaries are KLL sketches: partial ones are merged
    before the shuffle, and any set of them merges into one of the same error.
    """
    once = finite(trades).select("symbol", "ts", "deal_id", "price").distinct()
    return once.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.kll_sketch_agg_double("price", F.lit(size)).alias("summary")
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary for each of ``keys`` from stored ones, without reading trades."""
    return summaries.groupBy(*keys).agg(
        F.sum("n_trades").alias("n_trades"), F.kll_merge_agg_double("summary").alias("summary")
    )


def summary_prices(shares: Sequence[float]) -> list[Column]:
    """The price below which each share of a summary's trades lies, named p01, p50 and so on."""
    return [
        F.kll_sketch_get_quantile_double("summary", F.lit(float(q))).alias(f"p{round(q * 100):02d}") for q in shares
    ]
