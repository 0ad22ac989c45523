"""Payload texts that are nearly JSON objects, and values at the edge; all made up for the tests."""

import csv
import os

from pyspark.sql import functions as F

from tickwright.functions.payload import is_one_object, parse_price_map
from tickwright.operators.trades import parse_trades
from tickwright.sources.snapshots import read_market_snapshot

from conftest import MESSAGE_DDL, message_rows


def test_only_one_whole_object_counts(spark):
    good = ['{}', ' {"a":"1"} \n', '{"a":{"b":[1]},"a":2}', '{"a":"}] x"}']
    bad = ["{'a':'1'}", """{"a":'1'}""", '{"a":NaN}', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1} x', '[{}]', '', None,
           '{"a":', 'null']
    texts = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = texts.select("t", is_one_object(F.col("t")).alias("ok"), parse_price_map(F.col("t")).alias("m")).collect()
    assert {r.t for r in got if r.ok and r.m is not None} == set(good)
    assert not [r.t for r in got if r.m is not None and not r.ok]


def test_a_very_large_event_time_does_not_stop_the_job(spark):
    rows = message_rows(['{"base":"a","timestamp":9223372036854775807}', '{"base":"a","timestamp":5}',
                         "{'base':'a','timestamp':5}", '{"base":"a","timestamp":5} {"x":1}'])
    got = parse_trades(spark.createDataFrame(rows, MESSAGE_DDL)).orderBy("offset").collect()
    assert [r.timestamp is not None for r in got] == [False, True, False, False]


def test_standard_csv_quotes_are_read_exactly(spark, scratch):
    fields = ['x "y" z', "C:\\", "a,b", "s", "q", "1.5", "2", "3"]
    os.makedirs(os.path.join(scratch, "2024-01-01_markets.csv"))
    with open(os.path.join(scratch, "2024-01-01_markets.csv", "part-0.csv"), "w", newline="") as out:
        csv.writer(out).writerows([list("abcdefgh"), fields])
    assert list(read_market_snapshot(spark, scratch, "2024-01-01").collect()[0])[:8] == fields


def test_price_text_is_plain(spark):
    text = ('{"a":"1.50","a":12345678.9,"b":2.50,"c":1e3,"d":null,"e":"1.5E7","f":0.00001234,"g":-7,"h":1.5e-9,'
            '"i":100,"j":""}')
    row = spark.createDataFrame([(text,)], "t string").select(F.map_entries(parse_price_map(F.col("t"))).alias("m")).first()
    assert [(e.key, e.value) for e in row.m] == [
        ("a", "1.50"), ("a", "12345678.9"), ("b", "2.5"), ("c", "1000"), ("d", None), ("e", "1.5E7"), ("f", "0.00001234"),
        ("g", "-7"), ("h", "0.0000000015"), ("i", "100"), ("j", "")]
