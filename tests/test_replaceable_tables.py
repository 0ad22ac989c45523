"""Replaceable tables: changes appear whole, emptied partitions vanish, repeats change nothing."""

import datetime as dt
import os

from tickwright.sinks.replaceable import ReplaceableTable

DDL = "day date, base string, n int"


def _day(n):
    return dt.date(2024, 1, n)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partitions_are_replaced_and_emptied(spark, scratch):
    table = ReplaceableTable(os.path.join(scratch, "t"), ["day"])
    frame = lambda *rows: spark.createDataFrame(rows, DDL)
    table.create(frame((_day(1), "a", 1)))
    assert _rows(table.read(spark)) == []
    table.replace(frame((_day(1), "a", 1), (_day(2), "b", 2), (None, "c", 3)))
    table.replace(frame((_day(2), "b", 5), (_day(2), "b", 6)))
    want = [(_day(1), "a", 1), (_day(2), "b", 5), (_day(2), "b", 6), (None, "c", 3)]
    assert _rows(table.read(spark)) == sorted(want, key=str)
    # A change derived from the table itself moves its rows from one day to another.
    moved = table.read(spark).where("n = 1").selectExpr("date'2024-01-03' day", "base", "n")
    table.replace(moved, frame((_day(1), "", 0), (_day(3), "", 0)).select("day"))
    assert _rows(table.read(spark)) == sorted([(_day(3), "a", 1), *want[1:]], key=str)
    table.replace(frame().where("false"), frame((None, "", 0)).select("day"))
    assert _rows(table.read(spark)) == [(_day(2), "b", 5), (_day(2), "b", 6), (_day(3), "a", 1)]


def test_a_reader_keeps_its_version_during_the_next_change(spark, scratch):
    table = ReplaceableTable(os.path.join(scratch, "t"), ["day"])
    table.replace(spark.createDataFrame([(_day(1), "a", 1)], DDL))
    before = table.read(spark)
    table.replace(spark.createDataFrame([(_day(1), "a", 2)], DDL))
    assert _rows(before) == [(_day(1), "a", 1)] and _rows(table.read(spark)) == [(_day(1), "a", 2)]


def test_a_repeated_version_starts_from_the_one_before(spark, scratch):
    table = ReplaceableTable(os.path.join(scratch, "t"), ["day"])
    one = spark.createDataFrame([(_day(1), "a", 1)], DDL)
    table.create(one)

    def add(version):
        rows = table.read(spark, before=version).unionByName(one).groupBy("day", "base").sum("n")
        table.replace(rows.selectExpr("day", "base", "cast(`sum(n)` as int) n"), version=version)
        return table.read(spark).first().n

    assert [add(v) for v in (0, 0, 1, 4, 4, 4, 7)] == [1, 1, 2, 3, 3, 3, 4]
