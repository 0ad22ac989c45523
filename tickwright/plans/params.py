"""Parameter handling shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F


def timestamp_param(value, default: Column | None = None) -> Column:
    """A timestamp parameter as a Column: a literal when given, else ``default``."""
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def date_param(value, default: Column | None = None) -> Column:
    """A date parameter as a Column: a literal when given, else ``default``."""
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))


def latest(df: DataFrame, column: str) -> Column:
    """The largest value of ``column`` as a scalar subquery (one aggregate job)."""
    return df.select(F.max(column)).scalar()
