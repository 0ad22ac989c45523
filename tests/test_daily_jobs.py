"""The daily fetch, the daily close and the backtest on rows made up for the tests."""

import datetime as dt
import os

import pytest

from conftest import MESSAGE_DDL
from tickwright.operators import price_analytics as pa
from tickwright.plans import market_fetch, marts


def test_every_tracked_asset_is_requested_once_a_day(spark, scratch):
    spark.createDataFrame([("a", True), ("b", True), ("c", True), ("d", False)], "asset_id string, tracked boolean") \
        .selectExpr("*", "'' symbol", "'' name", "1 rank", "timestamp'2024-01-01' listed_at") \
        .write.parquet(os.path.join(scratch, "coin_assets.parquet"))
    calls = os.path.join(scratch, "calls")
    os.mkdir(calls)

    def get(url):
        asset = url.rsplit("/", 1)[1]
        with open(os.path.join(calls, asset), "a") as out:
            out.write(".")
        body = '{"data":[{"exchange":"x","base":"%s","priceUsd":"1.5"},{"exchange":"y"}]}' % asset
        return {"a": (200, body), "b": (500, "<html>")}.get(asset, (None, None))

    def run(days):
        return market_fetch.tracked_market_fetch(spark, scratch, days, market_fetch.over_http("m://host/{asset}", get=get),
                                                 os.path.join(scratch, "out"))

    rows = run(["2024-01-31"]).collect()
    assert sorted((r.file_key, r.exchange, r.base, r.price_usd) for r in rows) == [
        ("2024-02-01_markets.csv", "x", "a", "1.5"), ("2024-02-01_markets.csv", "y", None, None)]
    assert run(["2024-01-31"]).count() == 2
    sent = {name: os.path.getsize(os.path.join(calls, name)) for name in os.listdir(calls)}
    assert sent == {"a": 1, "b": 1, "c": 1}
    assert run(["2024-02-01", "2024-01-31"]).count() == 4
    assert os.path.getsize(os.path.join(calls, "c")) == 2
    written = spark.read.option("header", True).csv(os.path.join(scratch, "out", "snapshots", "2024-02-01_markets.csv"))
    assert written.count() == 2 and written.columns[:3] == ["exchange", "base", "quote"]


def _tables(spark, root, price):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    trade = lambda day, usd: (f'{{"base":"a","volume":2.0,"priceUsd":{usd},'
                              f'"timestamp":{int(at(day, 1).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}}}').encode()
    tables = {
        "trade_messages": ([(0, 1, at(1, 1), trade(1, 1.0)), (0, 2, at(2, 1), trade(2, price))], MESSAGE_DDL),
        "price_messages": ([(0, i, at(1, i), f'{{"a":"{i}","b":"9"}}'.encode()) for i in (3, 5, 4)], MESSAGE_DDL),
        "market_csv_lines": ([("2024-01-02_markets.csv/p.csv", 1, "h"), ("2024-01-02_markets.csv/p.csv", 2, "x,a,b,A,B,7,0,1"),
                              ("2024-01-02_markets.csv/p.csv", 3, "y,c,b,A,B,,0,1")], "file_name string, line_no int, line string")}
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def test_the_daily_close_joins_all_feeds_and_reloads_one_day(spark, scratch):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    target = os.path.join(scratch, "mart")
    want = {(first, "a"): (1, 2.0, 3.0, 5.0, 7.0, 1), (first, "b"): (0, None, 9.0, 9.0, None, None),
            (first, "c"): (0, None, None, None, None, 1), (second, "a"): (1, 20.0, None, None, None, None)}
    run = lambda **k: {tuple(r)[:2]: tuple(r)[2:] for r in marts.asset_daily_mart(spark, scratch, target=target, **k).collect()}
    _tables(spark, scratch, 10.0)
    assert run() == want
    assert run() == want
    _tables(spark, scratch, 30.0)
    assert run(day="2024-01-01") == want
    assert run(day="2024-01-02") == {**want, (second, "a"): (1, 60.0, None, None, None, None)}


def _loop(closes, signals):
    cash, units, buys, top, fall = 1.0, 0.0, 0, 1.0, 0.0
    for close, signal in zip(closes, signals):
        if signal == "up" and not units:
            cash, units, buys = 0.0, cash / close, buys + 1
        elif signal == "down" and units:
            cash, units = units * close, 0.0
        equity = cash + units * close
        top = max(top, equity)
        fall = max(fall, 1 - equity / top)
    return buys, equity - 1, closes[-1] / closes[0] - 1, fall


def test_backtest_matches_a_loop(spark):
    series = {"a": ([5, 6, 9, 4, 8, 2, 3, 6], [None, "up", None, "up", "down", "down", "up", None]),
              "b": ([5.0, 7.0], ["down", None]), "c": ([4.0], [None]), "d": ([1.0, 0.0, 2.0], ["up", None, None]),
              "e": ([2, 4, 3, 9, 1], ["up", "down", None, "up", "up"])}
    rows = [(base, dt.datetime(2024, 1, 1) + dt.timedelta(hours=3 * i), float(close), signal)
            for base, (closes, signals) in series.items() for i, (close, signal) in enumerate(zip(closes, signals))]
    got = pa.backtest(spark.createDataFrame(rows, "base string, hour_start timestamp, close double, signal string"))
    got = {r.base: tuple(r)[1:] for r in got.collect()}
    assert set(got) == set(series) - {"d"}
    for base, values in got.items():
        assert values == pytest.approx(_loop(*series[base]))
