"""Time functions.  The session time zone is UTC (see :mod:`tickwright.session`)."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def width_seconds(width: str | int) -> int:
    """Bucket width in seconds, from a number or text such as ``'1 minute'``, ``'2 hours'``."""
    if isinstance(width, int):
        return width
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", width.lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"unsupported width: {width!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def event_time(ms: Column, as_text: bool = False) -> Column:
    """Epoch milliseconds as a timestamp; with ``as_text`` whole-second text.

    Times outside the years 1 to 9999 are null.
    """
    ts = F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss") if as_text else ts


def bucket_start(ts: Column, width: str | int) -> Column:
    """Start of the clock-aligned, half-open bucket of ``width`` holding ``ts``."""
    micros = width_seconds(width) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def ingest_time(now: Column | None = None, as_text: bool = False) -> Column:
    """The ingest clock truncated to the second; ``now`` defaults to the batch clock."""
    ts = F.date_trunc("second", now if now is not None else F.current_timestamp())
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss") if as_text else ts


def load_date(now: Column | None = None, grain: str = "day", as_text: bool = False) -> Column:
    """Start of the load period (midnight for ``grain='day'``) of ``now``."""
    ts = F.date_trunc(grain, now if now is not None else F.current_timestamp())
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss") if as_text else ts


def snapshot_key(day: Column, day_offset: int = 0) -> Column:
    """Snapshot key ``YYYY-MM-DD_markets.csv`` of ``day`` shifted by ``day_offset`` days."""
    return F.concat(F.date_format(F.date_add(day, day_offset), "yyyy-MM-dd"),
                    F.lit("_markets.csv"))
