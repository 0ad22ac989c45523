"""Operators over price ticks: current prices, trends, changes, gaps and indicators.

Inputs are frames from :func:`tickwright.operators.prices.price_ticks` (optionally through
:func:`usable_ticks`).  Bucketed closes are aggregated first; indicator windows then run over
one row per (asset, bucket), whose count is bounded by the time span, not by the tick volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.functions.time import bucket_start
from tickwright.operators.prices import TICK_ORDER
from tickwright.operators.sequence import carry_forward, materialize, sign_change, with_previous
from tickwright.operators.smoothing import smooth
from tickwright.operators.trades import select_asset


def _tick_order() -> Column:
    return F.struct(*[F.col(c) for c in TICK_ORDER])


def latest_prices(ticks: DataFrame) -> DataFrame:
    """The latest usable tick of every asset."""
    agg = ticks.groupBy("base").agg(
        F.max_by(F.struct("price", "price_text", "tick_time"), _tick_order()).alias("_l"))
    return agg.select("base", "_l.price", "_l.price_text", "_l.tick_time")


def closes(ticks: DataFrame, width: str, name: str = "window_start") -> DataFrame:
    """The last tick price of each asset and clock-aligned bucket."""
    return ticks.groupBy("base", bucket_start(F.col("tick_time"), width).alias(name)).agg(
        F.max_by("price", _tick_order()).alias("close"))


def price_movement(ticks: DataFrame, asset: str | None = None,
                   width: str = "1 minute") -> DataFrame:
    """Last price per bucket and its change from the asset's previous non-empty bucket."""
    c = closes(select_asset(ticks, asset), width).withColumnRenamed("close", "price")
    w = Window.partitionBy("base").orderBy("window_start")
    prev = F.lag("price").over(w)
    out = c.withColumn("_prev", prev).withColumn("change", F.col("price") - F.col("_prev"))
    return out.withColumn("change_pct", F.when(F.col("_prev") != 0, F.lit(100.0) * F.col("change")
                                               / F.col("_prev"))).drop("_prev")


def change_points(ticks: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Ticks whose price differs from the asset's previous usable tick (or the first)."""
    prev = with_previous(ticks.select("partition", "offset", "pos", "base", "tick_time", "price"),
                         ["base"], TICK_ORDER, ["price"], "tick_time", bucket)
    return (prev.where(F.col("prev_price").isNull() | (F.col("price") != F.col("prev_price")))
            .select("partition", "offset", "pos", "base", "tick_time", "price", "prev_price"))


def spikes(ticks: DataFrame, threshold_pct: float = 5.0, bucket: str = "1 minute") -> DataFrame:
    """Ticks that jump by more than ``threshold_pct`` from the asset's previous tick."""
    prev = with_previous(ticks.select("partition", "offset", "pos", "base", "tick_time", "price"),
                         ["base"], TICK_ORDER, ["price"], "tick_time", bucket)
    out = prev.where(F.col("prev_price") > 0).withColumn(
        "jump_pct", F.lit(100.0) * (F.col("price") - F.col("prev_price")) / F.col("prev_price"))
    return out.where(F.abs(F.col("jump_pct")) > threshold_pct).select(
        "partition", "offset", "pos", "base", "tick_time", "price", "prev_price", "jump_pct")


def feed_gaps(ticks: DataFrame, threshold_seconds: float = 300,
              bucket: str = "1 minute") -> DataFrame:
    """Periods longer than the threshold between consecutive tick times of an asset."""
    times = ticks.select("base", "tick_time").distinct()
    prev = with_previous(times, ["base"], ["tick_time"], ["tick_time"], "tick_time", bucket)
    gap = (F.unix_micros("tick_time") - F.unix_micros("prev_tick_time")) / F.lit(1e6)
    return (prev.withColumn("gap_seconds", gap).where(F.col("gap_seconds") > threshold_seconds)
            .select("base", F.col("prev_tick_time").alias("gap_start"),
                    F.col("tick_time").alias("gap_end"), "gap_seconds"))


def gap_filled_minutes(ticks: DataFrame) -> DataFrame:
    """Every minute from each asset's first to last usable tick, forward-filled.

    The minute grid is generated per (asset, day), at most 1440 rows per array, and the fill
    carries the last close across days through per-day summaries.
    """
    c = closes(ticks, "1 minute", "minute_start")
    span = c.groupBy("base").agg(F.min("minute_start").alias("_first"),
                                 F.max("minute_start").alias("_last"))
    days = span.select("base", "_first", "_last", F.explode(F.sequence(
        F.date_trunc("day", "_first"), F.date_trunc("day", "_last"),
        F.expr("INTERVAL 1 DAY"))).alias("_day"))
    grid = days.select("base", F.explode(F.sequence(
        F.greatest("_day", "_first"),
        F.least(F.col("_day") + F.expr("INTERVAL 1439 MINUTES"), F.col("_last")),
        F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    full = grid.join(c, ["base", "minute_start"], "left")
    filled = carry_forward(full, ["base"], ["minute_start"], "close", "minute_start", "1 day",
                           out="price")
    return filled.select("base", "minute_start", "price",
                         F.col("close").isNull().alias("filled"))


def realized_volatility(ticks: DataFrame) -> DataFrame:
    """Daily realized volatility per asset from log returns between minute closes."""
    c = closes(ticks.where(F.col("price") > 0), "1 minute", "minute_start") \
        .withColumn("day", F.to_date("minute_start"))
    w = Window.partitionBy("base", "day").orderBy("minute_start")
    r = c.withColumn("_ret", F.log(F.col("close") / F.lag("close").over(w)))
    return (r.where(F.col("_ret").isNotNull()).groupBy("base", "day")
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.sqrt(F.sum(F.col("_ret") * F.col("_ret"))).alias("volatility")))


def ewma(ticks: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of minute closes per asset.

    The first minute's average is its close, so the state before it is that close.
    """
    c = closes(ticks, "1 minute", "minute_start")
    first = c.groupBy("base").agg(F.min_by("close", "minute_start").alias("_init"))
    data = c.join(first, "base").withColumn("_chunk", F.to_date("minute_start"))
    out = smooth(data, ["base"], ["minute_start"], "close", alpha, "_init", "_chunk", "ewma")
    return out.select("base", "minute_start", "close", "ewma")


def hourly_signals(ticks: DataFrame, short: int = 6, long: int = 24) -> DataFrame:
    """Hourly closes with both moving averages and ``signal``: up or down where the short average
    crosses the long one, else null."""
    c = closes(ticks, "1 hour", "hour_start")
    w = Window.partitionBy("base").orderBy("hour_start")

    def sma(n):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(F.lit(1)).over(frame) == n, F.avg("close").over(frame))

    out = c.withColumn("sma_short", sma(short)).withColumn("sma_long", sma(long))
    out = out.withColumn("_d", F.col("sma_short") - F.col("sma_long"))
    return (out.withColumn("signal", sign_change(F.lag("_d").over(w), F.col("_d")))
            .select("base", "hour_start", "close", "sma_short", "sma_long", "signal"))


def moving_average_crossover(ticks: DataFrame, short: int = 6, long: int = 24) -> DataFrame:
    """Hours where the short moving average of hourly closes crosses the long one."""
    return hourly_signals(ticks, short, long).where(F.col("signal").isNotNull())


def backtest(signals: DataFrame) -> DataFrame:
    """What buying on every up signal and selling on every down signal returns, per asset.

    ``signals`` has base, hour_start, close and signal.  Equity starts at 1 and follows the close while a
    position is held.  Assets with a close of 0 or below are left out.  The windows run over one
    row per asset and hour.
    """
    w = Window.partitionBy("base").orderBy("hour_start")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.coalesce(F.last("signal", ignorenulls=True).over(so_far) == "up", F.lit(False))
    lowest = F.min("close").over(Window.partitionBy("base"))
    steps = (signals.withColumn("lowest", lowest).where(F.col("lowest") > 0).withColumn("held", held)
             .withColumn("was_held", F.coalesce(F.lag("held").over(w), F.lit(False)))
             .withColumn("growth", F.when(F.col("was_held"), F.log(F.col("close") / F.lag("close").over(w)))
                         .otherwise(0.0))
             .withColumn("equity", F.exp(F.sum("growth").over(so_far)))
             .withColumn("fall", 1 - F.col("equity") / F.max("equity").over(so_far)))
    return (steps.groupBy("base").agg(
        F.count(F.when(F.col("held") & ~F.col("was_held"), 1)).alias("buys"),
        (F.max_by("equity", "hour_start") - 1).alias("strategy_return"),
        (F.max_by("close", "hour_start") / F.min_by("close", "hour_start") - 1).alias("hold_return"),
        F.max("fall").alias("max_drawdown")))


def rsi(ticks: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index of hourly closes with Wilder smoothing over ``n`` hours."""
    c = closes(ticks, "1 hour", "hour_start")
    w = Window.partitionBy("base").orderBy("hour_start")
    d = (c.withColumn("_diff", F.col("close") - F.lag("close").over(w))
         .withColumn("_i", F.row_number().over(w) - 1))
    d = (d.withColumn("_gain", F.greatest(F.col("_diff"), F.lit(0.0)))
         .withColumn("_loss", F.greatest(-F.col("_diff"), F.lit(0.0))))
    seed = (d.where((F.col("_i") >= 1) & (F.col("_i") <= n)).groupBy("base")
            .agg(F.count(F.lit(1)).alias("_k"), F.avg("_gain").alias("_g0"),
                 F.avg("_loss").alias("_l0"))
            .where(F.col("_k") == n).drop("_k"))
    rest = d.where(F.col("_i") > n).join(seed, "base").withColumn("_chunk",
                                                                  F.to_date("hour_start"))
    alpha = 1.0 / n
    gl = smooth(rest, ["base"], ["hour_start"], ["_gain", "_loss"], alpha, ["_g0", "_l0"],
                "_chunk", ["avg_gain", "avg_loss"])
    first = (d.where(F.col("_i") == n).join(seed, "base")
             .select("base", "hour_start", "close", F.col("_g0").alias("avg_gain"),
                     F.col("_l0").alias("avg_loss")))
    allrows = gl.select("base", "hour_start", "close", "avg_gain", "avg_loss").unionByName(first)
    ag, al = F.col("avg_gain"), F.col("avg_loss")
    value = (F.when((al == 0) & (ag > 0), F.lit(100.0))
             .when((al == 0) & (ag == 0), F.lit(50.0))
             .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ag / al)))
    return allrows.select("base", "hour_start", "close", value.alias("rsi"))


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Log return of each hourly close against the close one hour earlier."""
    c = closes(ticks.where(F.col("price") > 0), "1 hour", "hour_start")
    w = Window.partitionBy("base").orderBy("hour_start")
    prev_h = F.lag("hour_start").over(w)
    prev_c = F.lag("close").over(w)
    r = c.withColumn("_ph", prev_h).withColumn("_pc", prev_c)
    return (r.where(F.col("_ph") == F.col("hour_start") - F.expr("INTERVAL 1 HOUR"))
            .select("base", "hour_start", F.log(F.col("close") / F.col("_pc")).alias("ret")))


def return_correlation(returns: DataFrame, assets: DataFrame) -> DataFrame:
    """Pearson correlation of hourly returns for every pair of the given assets.

    ``assets`` has ``asset_id``.  Returns meet on their hour, and every pair is aggregated on its own;
    pairs without a common hour stay, with ``n`` 0.
    """
    ids = assets.agg(F.array_sort(F.collect_set("asset_id")).alias("ids"))
    pairs = (ids.select("ids", F.explode("ids").alias("asset_a"))
             .select("asset_a", F.explode(F.filter("ids", lambda other: other > F.col("asset_a"))).alias("asset_b")))
    a = returns.select("hour_start", F.col("base").alias("asset_a"), F.col("ret").alias("ret_a"))
    b = returns.select("hour_start", F.col("base").alias("asset_b"), F.col("ret").alias("ret_b"))
    moments = (a.join(b, "hour_start").where(F.col("asset_a") < F.col("asset_b")).groupBy("asset_a", "asset_b")
               .agg(F.count("*").alias("n"), F.corr("ret_a", "ret_b").alias("c"), F.var_pop("ret_a").alias("va"),
                    F.var_pop("ret_b").alias("vb")))
    known = F.when((F.col("n") >= 3) & (F.col("va") > 0) & (F.col("vb") > 0), F.col("c"))
    return pairs.join(moments, ["asset_a", "asset_b"], "left").select(
        "asset_a", "asset_b", F.coalesce("n", F.lit(0)).alias("n"), known.alias("correlation"))


def top_movers(ticks: DataFrame, as_of: Column, k: int = 5, hours: int = 24) -> DataFrame:
    """The ``k`` assets whose price rose most and the ``k`` that fell most since
    ``as_of - hours``."""
    then = as_of - F.expr(f"INTERVAL {hours} HOURS")
    agg = ticks.groupBy("base").agg(
        F.max_by("price", F.when(F.col("tick_time") <= as_of, _tick_order())).alias("now_price"),
        F.max_by("price", F.when(F.col("tick_time") <= then, _tick_order())).alias("then_price"))
    moves = (agg.where(F.col("now_price").isNotNull() & F.col("then_price").isNotNull()
                       & (F.col("then_price") != 0))
             .withColumn("change_pct", F.lit(100.0) * (F.col("now_price") - F.col("then_price"))
                         / F.col("then_price")))
    gain = Window.orderBy(F.col("change_pct").desc(), F.col("base"))
    lose = Window.orderBy(F.col("change_pct").asc(), F.col("base"))
    cols = ["side", "rank", "base", "then_price", "now_price", "change_pct"]
    g = moves.withColumn("rank", F.row_number().over(gain)).where(F.col("rank") <= k) \
        .withColumn("side", F.lit("gainer")).select(*cols)
    lo = moves.withColumn("rank", F.row_number().over(lose)).where(F.col("rank") <= k) \
        .withColumn("side", F.lit("loser")).select(*cols)
    return g.unionByName(lo)


def stale_assets(ticks: DataFrame, tracked: DataFrame, as_of: Column,
                 max_age_seconds: float = 300) -> DataFrame:
    """Tracked assets without a usable tick, or whose latest one is older than the limit."""
    last = (ticks.where(F.col("tick_time") <= as_of).groupBy("base")
            .agg(F.max("tick_time").alias("last_tick")))
    out = tracked.select("asset_id").join(last, F.col("asset_id") == F.col("base"), "left")
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("last_tick"))) / F.lit(1e6)
    return (out.withColumn("age_seconds", age)
            .where(F.col("last_tick").isNull() | (F.col("age_seconds") > max_age_seconds))
            .select("asset_id", "last_tick", "age_seconds"))


def price_at(points: DataFrame, ticks: DataFrame, asset: str = "base", at: str = "at",
             out: str = "feed_price", bucket: str = "1 minute") -> DataFrame:
    """Add ``out`` to every row: the price of the latest tick of its ``asset`` at or before ``at``.

    Ticks and rows are stacked into one timeline per asset, ticks first at equal times, and the last
    price is carried forward.  Rows without an asset or an earlier tick get null.
    """
    p = points.select(F.col(asset).alias("_asset"), F.col(at).alias("_time"), F.lit(1).alias("_kind"),
                      F.lit(0).alias("_partition"), F.lit(0).cast("long").alias("_offset"), F.lit(0).alias("_pos"),
                      F.lit(None).cast("double").alias("_tick"), F.struct(*points.columns).alias("_point"))
    t = ticks.select("base", "tick_time", F.lit(0), "partition", "offset", "pos", "price",
                     F.lit(None).cast(p.schema["_point"].dataType))
    order = ["_time", "_kind", "_partition", "_offset", "_pos"]
    both = carry_forward(materialize(p.union(t)), ["_asset"], order, "_tick", "_time", bucket, out="_price")
    return both.where(F.col("_kind") == 1).select("_point.*", F.col("_price").alias(out))


def feed_price_before(points: DataFrame, ticks: DataFrame,
                      bucket: str = "1 minute") -> DataFrame:
    """For each (base, at) point, the price of the latest tick strictly before ``at``."""
    p = points.select("base", F.col("at").alias("_time"), F.lit(0).alias("_kind"),
                      F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"),
                      F.lit(-1).alias("pos"), F.lit(None).cast("double").alias("_tick"), "at")
    t = ticks.select("base", F.col("tick_time").alias("_time"), F.lit(1).alias("_kind"),
                     "partition", "offset", "pos", F.col("price").alias("_tick"),
                     F.lit(None).cast("timestamp").alias("at"))
    order = ["_time", "_kind", "partition", "offset", "pos"]
    both = carry_forward(p.unionByName(t), ["base"], order, "_tick", "_time", bucket,
                         out="feed_price")
    return both.where(F.col("_kind") == 0).select("base", "at", "feed_price")
