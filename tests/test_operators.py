"""Boundaries and ties of the analytics operators, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tickwright.functions.ids import keyed_uuid
from tickwright.functions.time import bucket_start, snapshot_key
from tickwright.operators import price_analytics as pa
from tickwright.operators import trade_analytics as ta
from tickwright.operators.markets import measure, union_market_batches
from tickwright.operators.sessions import merge_sessions, trade_items

T0 = dt.datetime(2024, 1, 1)


def test_price_movement_change_against_previous_bucket(spark):
    ticks = spark.createDataFrame(
        [(0, 1, 0, "a", T0, 0.0), (0, 2, 0, "a", T0 + dt.timedelta(minutes=3), 5.0),
         (0, 3, 0, "a", T0 + dt.timedelta(minutes=4), 6.0)],
        "partition int, offset bigint, pos int, base string, tick_time timestamp, price double")
    rows = sorted(pa.price_movement(ticks).collect())
    assert [(r.change, r.change_pct) for r in rows] == [(None, None), (5.0, None),
                                                        (1.0, 20.0)]


def test_recent_trades_break_ties_by_offset(spark):
    trades = spark.createDataFrame(
        [("a", "buy", 0, 5, T0, 1.0, 1.0, 1.0), ("a", "buy", 0, 9, T0, 2.0, 1.0, 2.0)],
        "base string, direction string, partition int, offset bigint, trade_time timestamp, "
        "price double, volume double, price_usd double")
    rows = ta.recent_trades(trades, k=1).collect()
    assert [(r.rank, r.offset) for r in rows] == [(1, 9)]


def test_direction_streaks_span_buckets(spark):
    rows = [("a", 0, i, T0 + dt.timedelta(seconds=50 * i), "buy") for i in range(12)]
    rows += [("a", 0, 12, T0 + dt.timedelta(seconds=600), "sell")]
    trades = spark.createDataFrame(rows, "base string, partition int, offset bigint, "
                                         "trade_time timestamp, direction string")
    got = ta.direction_streaks(trades, min_trades=10).collect()
    assert [(r.start_offset, r.trades, r.direction) for r in got] == [(0, 12, "buy")]


def test_sessions_split_on_quiet_gap(spark):
    times = [0, 60, 359, 659, 2000]
    trades = spark.createDataFrame([("a", T0 + dt.timedelta(seconds=s), 1.0) for s in times],
                                   "base string, trade_time timestamp, volume double")
    got = sorted(merge_sessions(trade_items(trades), 300).collect())
    # 659 - 359 is exactly the gap, which is not less than it: a new session starts.
    assert [(r.trades, r.session_start) for r in got] == [
        (3, T0), (1, T0 + dt.timedelta(seconds=659)), (1, T0 + dt.timedelta(seconds=2000))]
    assert got[0].session_end == T0 + dt.timedelta(seconds=359 + 300)


def test_asof_takes_latest_tick_at_or_before(spark):
    trades = spark.createDataFrame(
        [(0, 1, "a", T0 + dt.timedelta(minutes=5), 11.0), (0, 2, "a", T0, 10.0),
         (0, 3, "b", T0, 1.0)],
        "partition int, offset bigint, base string, trade_time timestamp, price_usd double")
    ticks = spark.createDataFrame(
        [(1, 1, 0, "a", T0, 10.0), (1, 2, 0, "a", T0 + dt.timedelta(minutes=6), 99.0),
         (1, 0, 1, "a", T0 - dt.timedelta(hours=3), 8.0)],
        "partition int, offset bigint, pos int, base string, tick_time timestamp, price double")
    got = {r.offset: r.feed_price for r in ta.price_asof(trades, ticks).collect()}
    assert got == {1: 10.0, 2: 10.0, 3: None}


def test_float_narrowing_and_decimal_text(spark):
    df = spark.createDataFrame([("1234567890.12",), ("oops",), ("",), ("1e3",), ("NaN",)],
                               "t string")
    got = [r.m for r in df.select(measure(F.col("t")).alias("m")).collect()]
    assert got == [1234567936.0, None, None, 1000.0, None]


def test_union_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, a string")
    b = spark.createDataFrame([(2,)], "id int")
    rows = sorted(union_market_batches([a, b]).collect(), key=lambda r: r.id)
    assert [(r.id, r.a) for r in rows] == [(1, "x"), (1, "x"), (2, None)]


def test_snapshot_key_and_buckets(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31), T0 + dt.timedelta(minutes=7))],
                               "d date, t timestamp")
    row = df.select(snapshot_key(F.col("d"), 1).alias("k"),
                    bucket_start(F.col("t"), "5 minutes").alias("b")).collect()[0]
    assert row.k == "2025-01-01_markets.csv" and row.b == T0 + dt.timedelta(minutes=5)


def test_keyed_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([(0, 1), (0, 2), (0, 1)], "partition int, offset bigint")
    ids = [r.u for r in df.select(keyed_uuid("trade", "partition", "offset").alias("u"))
           .collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1] and len(ids[0]) == 36
    assert [len(p) for p in ids[0].split("-")] == [8, 4, 4, 4, 12]


def test_components_keep_assets_without_a_partner(spark):
    from tickwright.operators.market_analytics import component_table, connected_components, \
        pair_edges
    rows = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", None), ("z", "y")],
                                 "base string, quote string")
    got = {r.asset: (r.component, r.size) for r in
           component_table(connected_components(pair_edges(rows))).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 1),
                   "y": ("y", 2), "z": ("y", 2)}


def test_exchange_summary_counts_one_day_and_nulls_zero_volume_price(spark):
    from tickwright.operators.market_analytics import exchange_summary
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "e1", "a", "q", 10.0, 2.0), (dt.date(2024, 1, 1), "e1", "a", "r",
                                                           30.0, 4.0),
         (dt.date(2024, 1, 2), "e1", "a", "q", 99.0, 9.0),
         (dt.date(2024, 1, 1), "e2", "a", "q", 0.0, 5.0)],
        "day date, exchange string, base string, quote string, volume_usd_24_hr double, "
        "price_usd double")
    got = {r.exchange: (r.pairs, r.volume_usd, r.price_usd) for r in
           exchange_summary(rows, F.lit(dt.date(2024, 1, 1))).collect()}
    assert got == {"e1": (2, 40.0, 3.5), "e2": (1, 0.0, None)}
