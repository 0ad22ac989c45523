"""Fetching on executors, DataFrame stamps and loading CSV snapshot folders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from tickwright.operators.markets import collection_rows
from tickwright.operators.stamps import with_ingest_time, with_load_date, with_row_id, \
    with_snapshot_key
from tickwright.plans import markets
from tickwright.sources.fetch import fetch_market_responses


def test_fetch_runs_injected_fetch_per_asset(spark):
    # Made-up responses for the test: one market for "a", a rate limit for "b".
    replies = {"a": (200, '{"data":[{"exchange":"x","base":"a","quote":"usd"}]}'),
               "b": (429, None)}
    assets = spark.createDataFrame([("a",), ("b",)], "asset_id string")
    got = fetch_market_responses(assets, "mem://{asset}",
                                 fetch=lambda url: replies[url.split("//")[1]], concurrency=2)
    rows = {r.asset: (r.status, r.body) for r in got.collect()}
    assert rows == replies
    kept, failed = collection_rows(got, F.current_date())
    assert [r.base for r in kept.collect()] == ["a"] and failed.count() == 1


def test_stamps(spark):
    now = F.lit(dt.datetime(2024, 12, 31, 10, 11, 12, 500000))
    df = spark.createDataFrame([(0, 1), (0, 2)], "partition int, offset bigint")
    out = with_snapshot_key(with_load_date(with_ingest_time(
        with_row_id(df, ["partition", "offset"]), now, name="ingest"), now, name="load"),
        F.to_date(now), 1).collect()
    assert out[0].ingest == dt.datetime(2024, 12, 31, 10, 11, 12)
    assert out[0].load == dt.datetime(2024, 12, 31)
    assert out[0].file_key == "2025-01-01_markets.csv"
    assert out[0].uuid != out[1].uuid and len(out[0].uuid) == 36
    again = with_row_id(df, ["partition", "offset"]).collect()
    assert [r.uuid for r in again] == [r.uuid for r in out]
    text = with_load_date(df, now, as_text=True).collect()[0].timestamp
    assert text == "2024-12-31 00:00:00"


def test_collected_snapshot_loads_from_its_folder(spark, scratch):
    root = data_dir("sf0.01")
    snapshots = os.path.join(scratch, "snapshots")
    collected = markets.market_collection(spark, root, "2025-06-07", snapshots)
    loaded = markets.load_snapshot_folder(spark, snapshots, "2025-06-08",
                                          os.path.join(scratch, "history"))
    assert loaded.count() == collected.count()
    assert {r.timestamp for r in loaded.select("timestamp").distinct().collect()} == \
        {dt.datetime(2025, 6, 8)}
    assert loaded.select("uuid").distinct().count() == loaded.count()


def test_wrong_width_folder_is_rejected(spark, scratch):
    folder = os.path.join(scratch, "snap", "2024-01-02_markets.csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.csv"), "w") as f:
        f.write("a,b,c,d,e,f,g,h\nx,y,z,X,Y,1,2,3\nx,y,z,X,Y,1,2\n")
    import pytest
    with pytest.raises(markets.SnapshotRejected):
        markets.load_snapshot_folder(spark, os.path.join(scratch, "snap"), "2024-01-02",
                                     os.path.join(scratch, "history"))
    assert not os.path.exists(os.path.join(scratch, "history"))


def test_a_request_without_a_response_has_no_status(spark, tmp_path):
    from tickwright.sources.fetch import http_fetch
    assert http_fetch((tmp_path / "missing").as_uri()) == (None, None)
    assets = spark.createDataFrame([("a",), ("b",)], "asset_id string")
    got = fetch_market_responses(assets, "{asset}", lambda url: (200, "{}") if url == "a" else (None, None))
    assert {(r.asset, r.status, r.body) for r in got.collect()} == {("a", 200, "{}"), ("b", None, None)}
