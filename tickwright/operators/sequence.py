"""Ordered per-key scans that stay parallel when one key is hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so an asset
holding a third of the feed would serialise the job.  These helpers split each key's
timeline into fixed time buckets: the row-level window runs per (key, bucket), and only one
summary row per (key, bucket) crosses buckets, in a window whose size grows with the time
span, not with the data volume.  The summary is joined back on the same (key, bucket)
columns the row-level window is partitioned by, so the large side is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.functions.time import bucket_start

DEFAULT_BUCKET = "1 minute"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it from there.

    The ordered scans read their input several times (row windows, bucket summaries and the
    join back); materialising the narrow input once avoids re-reading and re-parsing the
    raw feed for every branch, and cuts the lineage a lost executor would have to replay.
    """
    from tickwright.session import work_root
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def with_bucket(df: DataFrame, time_col: str, width: str = DEFAULT_BUCKET,
                name: str = "_bucket") -> DataFrame:
    """Add the clock-aligned bucket of ``time_col`` used to split a key's timeline."""
    return df.withColumn(name, bucket_start(F.col(time_col), width))


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  time_col: str, width: str = DEFAULT_BUCKET,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value of the previous row of the key.

    Rows are ordered by ``order`` (which must start with ``time_col`` and be unique within a
    key).  The first row of a key gets nulls.  Key columns must be non-null.
    """
    b = "_bucket"
    data = with_bucket(df, time_col, width, b)
    w = Window.partitionBy(*keys, b).orderBy(*_cols(order))
    marked = data.withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    for v in values:
        marked = marked.withColumn(prefix + v, F.lag(v).over(w))
    last = data.groupBy(*keys, b).agg(
        F.max_by(F.struct(*values), F.struct(*_cols(order))).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(b)
    carry = last.select(*keys, b, F.lag("_last").over(wb).alias("_carry"))
    joined = marked.join(carry, keys + [b], "left")
    for v in values:
        joined = joined.withColumn(
            prefix + v, F.when(F.col("_first_in_bucket"), F.col("_carry")[v])
            .otherwise(F.col(prefix + v)))
    return joined.drop("_first_in_bucket", "_carry", b)


def carry_forward(df: DataFrame, keys: list[str], order: list[str], value: str,
                  time_col: str, width: str = DEFAULT_BUCKET,
                  out: str | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the key.

    ``value`` may be a struct column to carry several fields at once.  This is the
    building block of as-of joins, run labelling and forward fill.
    """
    out = out or f"{value}_carried"
    b = "_bucket"
    data = with_bucket(df, time_col, width, b)
    order_cols = _cols(order)
    w = (Window.partitionBy(*keys, b).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = data.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    summary = data.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order_cols)))
        .alias("_bucket_last"))
    wb = (Window.partitionBy(*keys).orderBy(b)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, b, F.last("_bucket_last", ignorenulls=True).over(wb)
                           .alias("_carry"))
    joined = local.join(carry, keys + [b], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_local", "_carry", b))


def sign_change(prev: Column, cur: Column) -> Column:
    """'up' when ``cur`` turns positive from zero or below, 'down' when it turns negative."""
    return (F.when((prev <= 0) & (cur > 0), F.lit("up"))
            .when((prev >= 0) & (cur < 0), F.lit("down")))
