"""Activity sessions: maximal runs of trades separated by less than a quiet gap.

Sessions are computed by interval merging, so the same code builds them from raw trades
(each a zero-length interval) or refreshes stored sessions with newly arrived trades.  The
running maximum of earlier interval ends is computed per (asset, time bucket) with a
per-bucket summary carried across buckets, so a hot asset is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwright.functions.time import bucket_start
from tickwright.operators.sequence import carry_forward, materialize


def _running_max_before(df: DataFrame, key: str, order: list[str], value: str, time_col: str,
                        width: str, out: str) -> DataFrame:
    b = "_rb"
    data = df.withColumn(b, bucket_start(F.col(time_col), width))
    w = (Window.partitionBy(key, b).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, -1))
    local = data.withColumn("_lmax", F.max(value).over(w))
    summary = data.groupBy(key, b).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, b, F.max("_bmax").over(wb).alias("_cmax"))
    joined = local.join(carry, [key, b], "left")
    return (joined.withColumn(out, F.greatest("_lmax", "_cmax"))
            .drop("_lmax", "_cmax", b))


def merge_sessions(items: DataFrame, gap_seconds: int = 300,
                   width: str = "1 minute") -> DataFrame:
    """Merge intervals (``base, start, last, trades, volume``) closer than the gap.

    An item continues the current session when it starts less than ``gap_seconds`` after
    the latest end seen so far for its asset.  Returns one row per session with
    ``session_start``, ``last_trade``, ``session_end`` (last trade plus the gap), ``trades``
    and ``volume``.
    """
    order = ["start", "last", "_tie"]
    data = materialize(items.withColumn("_tie", F.monotonically_increasing_id()))
    data = _running_max_before(data, "base", order, "last", "start", width, "_prev_end")
    gap_us = F.lit(gap_seconds * 1_000_000)
    new_run = (F.col("_prev_end").isNull()
               | ((F.unix_micros("start") - F.unix_micros("_prev_end")) >= gap_us))
    data = materialize(data.withColumn("_run_start", F.when(new_run, F.col("start"))))
    labelled = carry_forward(data, ["base"], order, "_run_start", "start", width, out="_run")
    sessions = labelled.groupBy("base", "_run").agg(
        F.max("last").alias("last_trade"), F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"))
    return sessions.select(
        "base", F.col("_run").alias("session_start"), "last_trade",
        (F.col("last_trade") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        "trades", "volume")


def trade_items(trades: DataFrame) -> DataFrame:
    """Trades as zero-length intervals for :func:`merge_sessions`."""
    return trades.where(F.col("base").isNotNull()).select(
        "base", F.col("trade_time").alias("start"), F.col("trade_time").alias("last"),
        F.lit(1).cast("long").alias("trades"), F.col("volume").alias("volume"))


def session_items(sessions: DataFrame) -> DataFrame:
    """Stored sessions as intervals for :func:`merge_sessions`."""
    return sessions.select("base", F.col("session_start").alias("start"),
                           F.col("last_trade").alias("last"), "trades", "volume")
