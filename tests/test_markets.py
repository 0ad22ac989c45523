"""Snapshot loading, reloading and collection."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tickwright.operators.markets import conform_markets, narrow_measures
from tickwright.plans import markets
from tickwright.sources import tables
from tickwright.sources.snapshots import read_market_snapshot, snapshot_day_of_file


def _days(spark, root):
    lines = tables.market_csv_lines(spark, root)
    checks = markets.market_csv_validation(spark, root)
    bad = {r.snapshot_day.isoformat() for r in checks.where("day_rejected").collect()}
    days = {r.d.isoformat() for r in
            lines.select(snapshot_day_of_file(F.col("file_name")).alias("d")).distinct().collect()}
    return sorted(days - bad), sorted(bad)


def test_rejected_day_raises_and_writes_nothing(spark, scratch):
    root = data_dir("sf0.01")
    good, bad = _days(spark, root)
    assert bad, "the tables hold a day with a wrong-width line"
    history = os.path.join(scratch, "history")
    with pytest.raises(markets.SnapshotRejected):
        markets.market_snapshot_load(spark, root, bad[0], history)
    assert not os.path.exists(history)


def test_rerun_appends_the_day_again(spark, scratch):
    root = data_dir("sf0.01")
    good, _ = _days(spark, root)
    history = os.path.join(scratch, "history")
    first = markets.market_snapshot_load(spark, root, good[0], history).count()
    markets.market_snapshot_load(spark, root, good[0], history)
    all_rows = spark.read.parquet(history)
    assert all_rows.count() == 2 * first
    assert all_rows.select("uuid").distinct().count() == 2 * first


def test_replace_day_keeps_one_load_per_day(spark, scratch):
    root = data_dir("sf0.01")
    good, _ = _days(spark, root)
    history = os.path.join(scratch, "history")
    final = markets.market_history_replace_day(spark, root, good[0], history)
    per_day = {r.timestamp.date().isoformat(): r["count"] for r in
               final.groupBy("timestamp").count().collect()}
    single = markets.market_snapshot_load(spark, root, good[0],
                                          os.path.join(scratch, "one")).count()
    assert set(per_day) == set(good)
    assert per_day[good[0]] == single


def test_collection_csv_round_trips_through_the_loader(spark, scratch):
    root = data_dir("sf0.01")
    snapshots = os.path.join(scratch, "snapshots")
    rows = markets.market_collection(spark, root, "2025-06-05", snapshots)
    assert {r.file_key for r in rows.select("file_key").distinct().collect()} == \
        {"2025-06-06_markets.csv"}
    back = read_market_snapshot(spark, snapshots, "2025-06-06")
    assert [r for r in back.collect() if r._corrupt_record is not None] == []
    loaded = narrow_measures(conform_markets(back.drop("_corrupt_record")))
    expected = narrow_measures(conform_markets(rows.drop("file_key")))
    assert loaded.exceptAll(expected).count() == 0
    assert expected.exceptAll(loaded).count() == 0


def test_failed_responses_are_skipped(spark):
    df = spark.createDataFrame(
        [("a", 429, None), ("a", 200, '{"data":[]}'), ("b", 200, '{"data":[{"base":"b"}]}'),
         ("c", 500, "<html>"), ("d", 200, '{"data":[{"base":"d"')],
        "asset string, status int, body string")
    from tickwright.operators.markets import flatten_market_responses, parse_responses, \
        split_responses
    kept, failed = split_responses(parse_responses(df))
    assert sorted(r.asset for r in failed.collect()) == ["a", "c", "d"]
    assert [r.base for r in flatten_market_responses(kept).collect()] == ["b"]


def test_daily_batch_loads_the_day_collected_before(spark, scratch):
    root = data_dir("sf0.01")
    good, _ = _days(spark, root)
    run_day = good[-2]
    out = markets.daily_market_batch(spark, root, run_day, os.path.join(scratch, "s"),
                                     os.path.join(scratch, "h"))
    assert {r.timestamp.date().isoformat() for r in out.collect()} == {run_day}
    assert os.path.isdir(os.path.join(scratch, "s", f"{_next(run_day)}_markets.csv"))


def _next(day):
    import datetime as dt
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
