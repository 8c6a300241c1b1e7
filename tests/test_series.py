"""Series against hand-made days and plain searches over small made-up trades."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickgrid.operators import candles as C
from tickgrid.operators import series as S

TRADES = "symbol string, ts timestamp_ntz, price double, deal_id long"


def at(day, hour, minute=0, second=0, ms=0):
    return dt.datetime(2020, 1, day, hour, minute, second, ms * 1000)


@pytest.fixture(scope="module")
def busy(spark):
    """Trades of four contracts over three days; one of them holds most rows, and many share a moment."""
    draw = random.Random(5)
    rows = []
    for n in range(3000):
        symbol = draw.choices(["ABH0", "ABM0", "ABU0", "CDH0"], [20, 2, 1, 1])[0]
        moment = at(draw.choice([6, 7, 9]), draw.choice([0, 9, 10, 11, 22, 23]), draw.randrange(60), draw.randrange(0, 60, 20))
        rows.append((symbol, moment, round(draw.uniform(-5, 5), 2), draw.choice([n, n // 2])))
    rows += draw.choices(rows, k=200) + [("ABH0", at(6, 10), None, 1), ("ABH0", at(6, 10), float("nan"), 1)]
    return [*rows, ("ABU0", at(9, 0), 1.0, -1)]  # before any front trade of its day


def clean(rows):
    return {r for r in rows if r[2] is not None and r[2] == r[2]}


def ohlc(trades):
    by_time = sorted((t[1], t[3], t[2]) for t in trades)
    prices = [t[2] for t in trades]
    return by_time[0][2], max(prices), min(prices), by_time[-1][2]


def test_a_day_with_one_trade_is_filled_to_the_end_of_the_session(spark):
    trades = spark.createDataFrame([("A", at(6, 17, 41), 2.5, 1), ("A", at(7, 17, 59), 3.0, 2)], TRADES)
    series = S.fill_gaps(C.build_candles(trades, 300_000, None, None, None, "1000", "1800"), 300_000, "1800")
    assert [tuple(r)[1:] for r in series.orderBy("moment").collect()] == [
        (at(6, 17, 40), 2.5, 2.5, 2.5, 2.5, False), (at(6, 17, 45), 2.5, 2.5, 2.5, 2.5, True),
        (at(6, 17, 50), 2.5, 2.5, 2.5, 2.5, True), (at(6, 17, 55), 2.5, 2.5, 2.5, 2.5, True),
        (at(7, 17, 55), 3.0, 3.0, 3.0, 3.0, False),
    ]


def test_the_front_contract_follows_the_day_before(spark):
    trades = spark.createDataFrame([
        ("ABM0", at(6, 10), 1.0, 1), ("ABH0", at(6, 11), 2.0, 2),  # a tie: the least code leads
        ("ABH0", at(8, 10), 3.0, 3), ("ABM0", at(8, 11), 4.0, 4), ("ABM0", at(8, 12), 5.0, 5), ("ABM0", at(8, 12), 5.0, 5),
        ("ABU0", at(9, 10), 6.0, 6), ("CDH0", at(9, 10), 6.0, 7), ("ABH0-ABM0", at(9, 10), 0.1, 8),  # the front rests
        ("ABU0", at(10, 10), 7.0, 9), ("ABM0", at(10, 10), 8.0, 10),
    ], TRADES)
    rows = S.continuous_futures(trades).orderBy("day").collect()
    assert [(r["product"], r.day.day, r.symbol, r.open, r.close, r.rolled) for r in rows] == [
        ("AB", 8, "ABH0", 3.0, 3.0, False), ("AB", 10, "ABU0", 7.0, 7.0, True),
    ]


def test_sliding_candles_equal_a_search_of_every_window(spark, busy):
    found = S.sliding_candles(S.finite(spark.createDataFrame(busy, TRADES)), 3_600_000, 300_000, "1000", "2330")
    want = {}
    for symbol in {r[0] for r in busy}:
        for day in (6, 7, 9):
            start = at(day, 10)
            while start + dt.timedelta(hours=1) <= at(day, 23, 30):
                inside = [r for r in clean(busy) if r[0] == symbol and start <= r[1] < start + dt.timedelta(hours=1)]
                if inside:
                    want[symbol, start] = ohlc(inside)
                start += dt.timedelta(minutes=5)
    assert {(r.symbol, r.moment): (r.open, r.high, r.low, r.close) for r in found.collect()} == want


def test_a_step_must_divide_the_width(spark, busy):
    with pytest.raises(ValueError):
        S.sliding_candles(spark.createDataFrame(busy, TRADES), 3_600_000, 420_000, "1000", "2300")


def test_the_basis_equals_a_search_of_all_earlier_front_trades(spark, busy):
    trades, deals = clean(busy), defaultdict(set)
    for symbol, moment, _, deal in trades:
        deals[symbol[:2], moment.date(), symbol].add(deal)
    days = {p: sorted({d for q, d, _ in deals if q == p}) for p in ("AB", "CD")}
    want = {}
    for r in trades:
        product, day = r[0][:2], r[1].date()
        place = days[product].index(day)
        if place:
            before = days[product][place - 1]
            front = min((-len(v), s) for (p, d, s), v in deals.items() if (p, d) == (product, before))[1]
            if r[0] != front:
                earlier = [(x[1], x[3], x[2]) for x in trades if x[0] == front and x[1].date() == day and (x[1], x[3]) < (r[1], r[3])]
                want[r] = front, max(earlier)[2] if earlier else None
    found = S.futures_basis(spark.createDataFrame(busy, TRADES)).collect()
    assert {(r.symbol, r.moment, r.price, r.deal_id): (r.front, r.front_price) for r in found} == want
    assert len(found) == len(want) and any(v[1] is None for v in want.values())
    assert all(r.basis is None if r.front_price is None else r.basis == r.price - r.front_price for r in found)


def test_more_trades_are_compared_in_more_tasks(spark, busy, monkeypatch):
    trades = spark.createDataFrame(busy, TRADES)
    whole = sorted(S.futures_basis(trades).collect(), key=str)
    monkeypatch.setattr(S, "TASK_ROWS", 50)
    spread = S.futures_basis(trades)
    assert spread.rdd.getNumPartitions() >= 3000 // 50
    assert sorted(spread.collect(), key=str) == whole


def test_bursts_run_across_midnight_and_end_at_the_exact_gap(spark, busy):
    rows = [
        *busy, ("N", at(6, 23, 58), 1.0, 1), ("N", at(7, 0, 2, 59, 999), 3.0, 2), ("N", at(7, 0, 2, 59, 999), None, 9),
        ("N", at(7, 0, 7, 59, 999), 2.0, 1), ("N", at(7, 0, 12, 59, 998), 2.0, 1),
    ]
    want = {}
    for symbol in {r[0] for r in rows}:
        burst = []
        for r in [*sorted((r for r in clean(rows) if r[0] == symbol), key=lambda r: r[1]), None]:
            if burst and (r is None or r[1] - burst[-1][1] >= dt.timedelta(minutes=5)):
                want[symbol, burst[0][1]] = burst[-1][1], len({x[3] for x in burst}), *ohlc(burst)
                burst = []
            burst.append(r)
    found = S.trading_bursts(spark.createDataFrame(rows, TRADES), 300_000).collect()
    assert {(r.symbol, r.started): (r.ended, r.n_deals, r.open, r.high, r.low, r.close) for r in found} == want
    assert ("N", at(6, 23, 58)) in want and ("N", at(7, 0, 7, 59, 999)) in want


def test_merged_summaries_keep_their_error(spark):
    # One instrument with 60,000 trades over three days of very different size.
    trades = spark.range(60_000).select(
        F.lit("A").alias("symbol"), F.lit(at(6, 10)).cast("timestamp_ntz").alias("ts"),
        ((F.col("id") * 7919) % 60_000).cast("double").alias("price"), F.col("id").alias("deal_id"),
    )
    day = F.when(F.col("deal_id") < 50, 0).when(F.col("deal_id") < 9000, 1).otherwise(2)
    trades = trades.withColumn("ts", F.timestamp_add("DAY", day, F.col("ts")))
    stored = S.price_summaries(trades.unionByName(trades.limit(500)))
    assert sorted(r.n_trades for r in stored.collect()) == [50, 8950, 51_000]
    whole = S.merge_summaries(stored, "symbol").select("n_trades", *S.summary_prices([0.01, 0.5, 0.99])).first()
    assert whole.n_trades == 60_000
    for share, price in ((0.01, whole.p01), (0.5, whole.p50), (0.99, whole.p99)):
        assert abs(price / 60_000 - share) <= 0.005


def test_no_trades_give_no_rows(spark, busy):
    none = spark.createDataFrame(busy, TRADES).where(F.lit(False))
    assert S.continuous_futures(none).count() == 0
    assert S.futures_basis(none).count() == 0
    assert S.trading_bursts(none, 300_000).count() == 0
    assert S.price_summaries(none).count() == 0
