"""DataFrame-level stamps: row ids, ingest time, load date and snapshot key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickwright.functions.ids import keyed_uuid, random_uuid
from tickwright.functions.time import ingest_time, load_date, snapshot_key


def with_row_id(df: DataFrame, key_cols: list[str] | None = None, name: str = "uuid",
                namespace: str = "row") -> DataFrame:
    """Add a UUID-shaped row id: random per row, or derived from ``key_cols`` so that a
    replayed row gets the same id."""
    uid = keyed_uuid(namespace, *key_cols) if key_cols else random_uuid()
    return df.withColumn(name, uid)


def with_ingest_time(df: DataFrame, now: Column | None = None, as_text: bool = False,
                     name: str = "timestamp") -> DataFrame:
    """Stamp rows with the ingest clock truncated to the second (one reading per query)."""
    return df.withColumn(name, ingest_time(now, as_text))


def with_load_date(df: DataFrame, now: Column | None = None, grain: str = "day",
                   as_text: bool = False, name: str = "timestamp") -> DataFrame:
    """Stamp rows with the start of the load period (midnight by default)."""
    return df.withColumn(name, load_date(now, grain, as_text))


def with_snapshot_key(df: DataFrame, day: Column | None = None, day_offset: int = 0,
                      name: str = "file_key") -> DataFrame:
    """Add the ``YYYY-MM-DD_markets.csv`` key of ``day`` (default today) shifted by
    ``day_offset`` days; the collector writes tomorrow's key, the loader reads today's."""
    base = day if day is not None else F.current_date()
    return df.withColumn(name, snapshot_key(base, day_offset))
