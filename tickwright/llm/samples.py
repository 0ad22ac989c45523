"""Bounded samples of rows that depend only on the rows' ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def sampled_rows(rows: DataFrame, id_column: str, limit: int) -> DataFrame:
    """The ``limit`` rows whose ids have the smallest hashes, or all rows if there are fewer.

    Rows without an id, or with the same one, have equal hashes.  Of those at the last hash only
    as many are taken as fit, so the sample never exceeds ``limit``.
    """
    place = F.xxhash64(F.lit(17), F.col(id_column))
    smallest = rows.select(place.alias("place")).orderBy("place").limit(limit)
    last = smallest.groupBy("place").count().orderBy(F.desc("place")).first()
    if last is None:
        return rows.limit(0)
    return rows.where(place < last["place"]).union(rows.where(place == last["place"]).limit(last["count"]))
