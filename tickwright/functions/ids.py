"""Row ids in UUID text form."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def keyed_uuid(namespace: str, *keys: Column | str) -> Column:
    """A UUID-shaped id derived from the key columns, stable across runs and replays.

    The md5 of ``namespace`` and the keys is laid out as 8-4-4-4-12 hex digits, so equal keys
    give equal ids and different keys give different ids (up to md5 collisions).
    """
    parts = [F.lit(namespace)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def random_uuid() -> Column:
    """A random version-4 UUID per row."""
    return F.expr("uuid()")
