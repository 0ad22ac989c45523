"""Parsing of raw trade and price messages, on small rows built here.

The payloads below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from conftest import MESSAGE_DDL, message_rows
from tickwright.operators.prices import explode_prices, price_ticks, usable_ticks
from tickwright.operators.trades import parse_trades, parse_trades_preview, valid_trades

GOOD = ('{"exchange":"kopex","base":"bitcoin","quote":"tether","direction":"buy",'
        '"price":42000.5,"volume":0.25,"timestamp":1704067200123,"priceUsd":42001.0}')


def _messages(spark, payloads):
    return spark.createDataFrame(message_rows(payloads), MESSAGE_DDL)


def test_valid_trade_is_typed(spark):
    row = parse_trades(_messages(spark, [GOOD])).collect()[0]
    assert row.is_valid
    assert row.timestamp == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert row.price_usd == 42001.0 and row.price == 42000.5 and row.base == "bitcoin"


def test_price_usd_falls_back_to_snake_case(spark):
    payload = GOOD.replace('"priceUsd":42001.0', '"price_usd":7.5')
    assert parse_trades(_messages(spark, [payload])).collect()[0].price_usd == 7.5


def test_junk_gives_invalid_rows_with_null_fields(spark):
    junk = ["bad", "{}", "", "null", "[1,2]", '{"price":"1.5","timestamp":5}',
            '{"timestamp":1.5}', '{"exchange":"x","timestamp":null}',
            '{"price":"NaN","timestamp":1}', b"\xff\xfe{\"timestamp\":1}"]
    df = _messages(spark, junk).union(
        spark.createDataFrame([(0, 99, dt.datetime(2024, 1, 1), None)], MESSAGE_DDL))
    rows = parse_trades(df).collect()
    assert len(rows) == len(junk) + 1
    assert not any(r.is_valid for r in rows)
    assert all(r.base is None and r.timestamp is None for r in rows)


def test_text_fields_must_be_json_text(spark):
    payloads = ['{"base":3,"timestamp":5}', '{"exchange":{"x":1},"timestamp":5}',
                '{"direction":true,"timestamp":5}', '{"quote":null,"base":"a","timestamp":5}']
    rows = parse_trades(_messages(spark, payloads)).collect()
    assert [r.is_valid for r in rows] == [False, False, False, True]
    assert rows[3].base == "a" and rows[3].quote is None
    preview = parse_trades_preview(_messages(spark, payloads)).collect()
    assert [r.base for r in preview] == [None, None, None, "a"]


def test_trailing_text_and_invalid_utf8_are_invalid(spark):
    payloads = ['{"base":"a","timestamp":5}x', b'{"base":"a\xff","timestamp":5}',
                '{"base":"a","timestamp":5} \n']
    rows = parse_trades(_messages(spark, payloads)).collect()
    assert [r.is_valid for r in rows] == [False, False, True]
    ticks = explode_prices(_messages(spark, ['{"a":"1"}x', b'{"a":"\xff"}', '{"b":"2"}']))
    assert [r.base for r in ticks.collect()] == ["b"]


def test_unknown_fields_are_ignored_and_missing_fields_null(spark):
    payload = '{"timestamp":5,"tradeId":3,"note":"x","base":"a"}'
    row = parse_trades(_messages(spark, [payload])).collect()[0]
    assert row.is_valid and row.base == "a" and row.price is None and row.direction is None


def test_redelivered_copies_count_once(spark):
    rows = message_rows([GOOD, GOOD.replace("0.25", "0.5")])
    df = spark.createDataFrame(rows + rows[:1], MESSAGE_DDL)
    assert valid_trades(df).count() == 2


def test_preview_keeps_fields_of_records_without_time(spark):
    payloads = [GOOD, '{"base":"x"}', '{"price":"1"}']
    rows = parse_trades_preview(_messages(spark, payloads)).collect()
    assert [r.base for r in rows] == ["bitcoin", "x", None]


def test_price_map_entries_keep_text_and_position(spark):
    df = _messages(spark, ['{"bitcoin":"1.50","xrp":2.50}', '{"xrp":null}',
                           '{"xrp":"1","xrp":"2"}', "{}", "bad", "[1]"])
    rows = sorted((r.offset, r.pos, r.base, r.price_text)
                  for r in explode_prices(df).collect())
    assert rows == [(0, 0, "bitcoin", "1.50"), (0, 1, "xrp", "2.5"), (1, 0, "xrp", None),
                    (2, 0, "xrp", "1"), (2, 1, "xrp", "2")]


def test_usable_ticks_drop_non_numbers(spark):
    df = _messages(spark, ['{"a":"NaN","b":"n/a","c":"","d":"1.5","e":"Infinity","f":"2e3"}'])
    got = {r.base: r.price for r in usable_ticks(price_ticks(df)).collect()}
    assert got == {"d": 1.5, "f": 2000.0}


def test_feed_selection_accepts_a_list_universe(spark):
    from tickwright.operators.prices import select_feed
    df = _messages(spark, ['{"a":"1","B":"2","b":"3"}'])
    got = sorted(r.base for r in select_feed(price_ticks(df), ["b", "c"]).collect())
    assert got == ["b"]
