"""Dashboard and analysis operators over valid trades.

Inputs are frames from :func:`tickwright.operators.trades.valid_trades`: one row per
distinct message with ``partition, offset, received_at, trade_time`` and the trade fields.
Aggregations group first and shuffle partial aggregates, so a hot asset costs no more than
any other key.  Ordered work runs per (asset, time bucket) through
:mod:`tickwright.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.functions.time import bucket_start
from tickwright.operators.price_analytics import price_at
from tickwright.operators.sequence import carry_forward, materialize, with_previous
from tickwright.operators.trades import select_asset, with_notional

TRADE_ORDER = ["trade_time", "partition", "offset"]


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in TRADE_ORDER])


def _sum0(expr: Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0.0))


def lag_ms(received: Column, event: Column) -> Column:
    """Broker time minus event time in whole milliseconds, rounded down."""
    return F.floor((F.unix_micros(received) - F.unix_micros(event)) / F.lit(1000)).cast("long")


def list_assets(trades: DataFrame) -> DataFrame:
    """Distinct non-null asset texts, exactly as sent, for the asset picker."""
    return trades.where(F.col("base").isNotNull()).select("base").distinct()


def trade_volume(trades: DataFrame, asset: str | None = None,
                 width: str = "1 minute") -> DataFrame:
    """Trade count and total, buy and sell volume per asset and clock-aligned bucket."""
    t = select_asset(trades.where(F.col("base").isNotNull()), asset)
    return (t.groupBy("base", bucket_start(F.col("trade_time"), width).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 _sum0(F.col("volume")).alias("volume"),
                 _sum0(F.when(F.col("direction") == "buy", F.col("volume"))).alias("buy_volume"),
                 _sum0(F.when(F.col("direction") == "sell", F.col("volume")))
                 .alias("sell_volume")))


def recent_trades(trades: DataFrame, asset: str | None = None, k: int = 10) -> DataFrame:
    """The latest ``k`` buys and latest ``k`` sells per asset, ranked from 1.

    ``row_number() <= k`` plans as a partial WindowGroupLimit before the shuffle, so each
    task forwards at most ``k`` rows per (asset, side).
    """
    t = select_asset(trades.where(F.col("base").isNotNull()
                                  & F.col("direction").isin("buy", "sell")), asset)
    w = Window.partitionBy("base", "direction").orderBy(
        *[F.col(c).desc() for c in TRADE_ORDER])
    return (t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("base", "direction", "rank", "partition", "offset", "trade_time",
                    "price", "volume", "price_usd"))


def buy_sell_imbalance(trades: DataFrame) -> DataFrame:
    """Hourly buy and sell USD volume per asset and their normalised difference."""
    t = with_notional(trades.where(F.col("base").isNotNull()))
    hourly = t.groupBy("base", bucket_start(F.col("trade_time"), "1 hour").alias("hour_start")) \
        .agg(_sum0(F.when(F.col("direction") == "buy", F.col("notional"))).alias("buy_usd"),
             _sum0(F.when(F.col("direction") == "sell", F.col("notional"))).alias("sell_usd"))
    total = F.col("buy_usd") + F.col("sell_usd")
    return hourly.withColumn("imbalance", F.when(total != 0, (F.col("buy_usd") - F.col("sell_usd"))
                                                 / total))


def cumulative_volume_delta(trades: DataFrame) -> DataFrame:
    """Hourly buy-minus-sell volume per asset and its running total.

    The running sum is a window over hourly aggregates, whose size per asset is bounded by
    the number of hours, not by the number of trades.
    """
    t = trades.where(F.col("base").isNotNull())
    signed = (F.when(F.col("direction") == "buy", F.coalesce(F.col("volume"), F.lit(0.0)))
              .when(F.col("direction") == "sell", -F.coalesce(F.col("volume"), F.lit(0.0)))
              .otherwise(F.lit(0.0)))
    hourly = t.groupBy("base", bucket_start(F.col("trade_time"), "1 hour").alias("hour_start")) \
        .agg(F.sum(signed).alias("delta"))
    w = (Window.partitionBy("base").orderBy("hour_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hourly.withColumn("cumulative_delta", F.sum("delta").over(w))


def trade_ohlcv(trades: DataFrame, width: str = "1 hour") -> DataFrame:
    """Open, high, low, close, volume and VWAP per asset pair and bucket, in quote units."""
    t = trades.where(F.col("base").isNotNull() & F.col("quote").isNotNull()
                     & (F.col("price") > 0))
    positive = F.col("volume") > 0
    return (t.groupBy("base", "quote",
                      bucket_start(F.col("trade_time"), width).alias("window_start"))
            .agg(F.min_by("price", _order_struct()).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", _order_struct()).alias("close"),
                 F.count(F.lit(1)).alias("trades"),
                 _sum0(F.col("volume")).alias("volume"),
                 F.sum(F.when(positive, F.col("price") * F.col("volume"))).alias("_pv"),
                 F.sum(F.when(positive, F.col("volume"))).alias("_v"))
            .withColumn("vwap", F.try_divide(F.col("_pv"), F.col("_v")))
            .drop("_pv", "_v"))


def trailing_window(trades: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Trades with ``as_of - hours < trade_time <= as_of``."""
    return trades.where((F.col("trade_time") > as_of - F.expr(f"INTERVAL {hours} HOURS"))
                        & (F.col("trade_time") <= as_of))


def asset_overview(trades: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """One row per asset traded in the window: count, USD volume, first/last USD price,
    change and buy share."""
    t = with_notional(trailing_window(trades.where(F.col("base").isNotNull()), as_of, hours))
    has_usd = F.col("price_usd").isNotNull()
    first_last = F.when(has_usd, _order_struct())
    agg = t.groupBy("base").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("notional").alias("volume_usd"),
        F.min_by("price_usd", first_last).alias("first_usd"),
        F.max_by("price_usd", first_last).alias("last_usd"),
        F.count(F.when(F.col("direction") == "buy", 1)).alias("_buys"),
        F.count(F.when(F.col("direction") == "sell", 1)).alias("_sells"))
    sides = F.col("_buys") + F.col("_sells")
    return (agg.withColumn("change_pct", F.when(F.col("first_usd") != 0, F.lit(100.0) * (
        F.col("last_usd") - F.col("first_usd")) / F.col("first_usd")))
        .withColumn("buy_share", F.when(sides > 0, F.col("_buys") / sides))
        .select("base", "trades", "volume_usd", "first_usd", "last_usd", "change_pct",
                "buy_share"))


def volume_leaders(trades: DataFrame, as_of: Column, k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` assets with the most USD volume in the window, ties by asset text.

    The ranking window runs over one row per asset, after the aggregation.
    """
    t = with_notional(trailing_window(trades.where(F.col("base").isNotNull()), as_of, hours))
    agg = t.groupBy("base").agg(F.count(F.lit(1)).alias("trades"),
                                F.sum("notional").alias("volume_usd"))
    w = Window.orderBy(F.col("volume_usd").desc_nulls_last(), F.col("base"))
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("rank", "base", "trades", "volume_usd"))


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of USD trade size per asset (exact count)."""
    t = with_notional(trades.where(F.col("base").isNotNull())).where(F.col("notional") > 0)
    q = F.percentile_approx("notional", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("base").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
            .select("base", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def arrival_lag_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p99 of broker delay per topic partition, exact count and max."""
    t = trades.withColumn("lag_ms", lag_ms(F.col("received_at"), F.col("trade_time")))
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return (t.groupBy("partition").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"),
                                       F.max("lag_ms").alias("max_lag_ms"))
            .select("partition", "trades", F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p99_ms"), "max_lag_ms"))


def distinct_assets_hourly(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trade count and HyperLogLog++ estimate of distinct assets per hour."""
    t = trades.where(F.col("base").isNotNull())
    return t.groupBy(bucket_start(F.col("trade_time"), "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.approx_count_distinct("base", rsd).alias("assets"))


def heavy_hitters(trades: DataFrame, share: float = 0.01) -> DataFrame:
    """Assets holding at least ``share`` of a day's trades.

    Counts per (day, asset) are exact: the aggregation combines map-side, and its output is
    bounded by days times assets, so no sketch is needed to keep it small.
    """
    t = trades.where(F.col("base").isNotNull()).withColumn("day", F.to_date("trade_time"))
    per = t.groupBy("day", "base").agg(F.count(F.lit(1)).alias("trades"))
    totals = per.groupBy("day").agg(F.sum("trades").alias("_total"))
    return (per.join(totals, "day").where(F.col("trades") >= F.lit(share) * F.col("_total"))
            .select("day", "base", "trades"))


def stratified_sample(trades: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A per-asset sample: each trade kept with probability ``fraction``, plus one per asset.

    The draw is a hash of the seed and the message key, so a seed always selects the same
    trades whatever the partitioning.  The trade with the smallest draw of each asset is
    always kept, so every asset appears.
    """
    t = trades.where(F.col("base").isNotNull())
    draw = (F.xxhash64(F.lit(seed), F.col("partition"), F.col("offset"))
            .bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    t = t.withColumn("_u", draw)
    least = t.groupBy("base").agg(F.min("_u").alias("_min_u"))
    return (t.join(least, "base")
            .where((F.col("_u") < fraction) | (F.col("_u") == F.col("_min_u")))
            .select("partition", "offset", "base", "trade_time", "price", "volume"))


def direction_streaks(trades: DataFrame, min_trades: int = 10,
                      bucket: str = "1 minute") -> DataFrame:
    """Maximal runs of same-side trades per asset with at least ``min_trades`` trades."""
    t = materialize(trades.where(F.col("base").isNotNull()
                                 & F.col("direction").isin("buy", "sell"))
                    .select("base", "partition", "offset", "trade_time", "direction"))
    prev = with_previous(t, ["base"], TRADE_ORDER, ["direction"], "trade_time", bucket)
    starts = materialize(prev.withColumn("_start", F.when(
        F.col("prev_direction").isNull() | (F.col("prev_direction") != F.col("direction")),
        F.struct(F.col("partition").alias("p"), F.col("offset").alias("o"),
                 F.col("trade_time").alias("t")))))
    labelled = carry_forward(starts, ["base"], TRADE_ORDER, "_start", "trade_time", bucket,
                             out="_run")
    runs = labelled.groupBy("base", "_run").agg(
        F.first("direction").alias("direction"),
        F.max("trade_time").alias("end_time"),
        F.count(F.lit(1)).alias("trades"))
    return (runs.where(F.col("trades") >= min_trades)
            .select("base", F.col("_run.p").alias("start_partition"),
                    F.col("_run.o").alias("start_offset"), "direction",
                    F.col("_run.t").alias("start_time"), "end_time", "trades"))


def price_outliers(trades: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Trades whose USD price is more than ``threshold_pct`` from the minute's median.

    The exact median is a window aggregate over (asset, minute), so the largest group any
    task holds is one asset's trades of one minute.
    """
    t = trades.where(F.col("base").isNotNull() & (F.col("price_usd") > 0)) \
        .withColumn("_minute", bucket_start(F.col("trade_time"), "1 minute"))
    w = Window.partitionBy("base", "_minute")
    out = (t.withColumn("median_usd", F.median("price_usd").over(w))
           .withColumn("deviation_pct", F.lit(100.0) * (F.col("price_usd") - F.col("median_usd"))
                       / F.col("median_usd")))
    return (out.where(F.abs(F.col("deviation_pct")) > threshold_pct)
            .select("partition", "offset", "base", "trade_time",
                    F.col("price_usd").alias("usd"), "median_usd", "deviation_pct"))


def volume_spikes(trades: DataFrame, z_threshold: float = 3.0, lookback: int = 24) -> DataFrame:
    """Hours whose USD volume is more than ``z_threshold`` deviations above the trailing day.

    Hours without trades count as zero: the trailing sum over a range window of hourly
    aggregates already treats missing hours so, and the divisor is the fixed lookback.
    """
    t = with_notional(trades.where(F.col("base").isNotNull()))
    hourly = t.groupBy("base", bucket_start(F.col("trade_time"), "1 hour").alias("hour_start")) \
        .agg(_sum0(F.col("notional")).alias("volume_usd"))
    secs = F.unix_seconds(F.col("hour_start"))
    w_base = Window.partitionBy("base")
    w_prev = Window.partitionBy("base").orderBy(secs).rangeBetween(-lookback * 3600, -3600)
    n = float(lookback)
    out = (hourly.withColumn("_first", F.min("hour_start").over(w_base))
           .withColumn("_window", F.collect_list("volume_usd").over(w_prev))
           .where(F.col("hour_start") - F.expr(f"INTERVAL {lookback} HOURS") >= F.col("_first"))
           .withColumn("mean", F.aggregate("_window", F.lit(0.0), lambda a, x: a + x) / n))
    # Hours missing from the frame had no trades: each adds (0 - mean)^2 to the variance.
    missing = F.lit(n) - F.size("_window")
    squares = F.aggregate("_window", F.lit(0.0),
                          lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean")))
    out = out.withColumn("std", F.sqrt((squares + missing * F.col("mean") * F.col("mean")) / n))
    out = out.withColumn("z", (F.col("volume_usd") - F.col("mean")) / F.col("std"))
    return (out.where((F.col("std") > 0) & (F.col("z") > z_threshold))
            .select("base", "hour_start", "volume_usd", "mean", "std", "z"))


def late_trades(trades: DataFrame, threshold_seconds: float = 60) -> DataFrame:
    """Trades whose broker time trails their event time by more than the threshold."""
    t = trades.withColumn("lag_ms", lag_ms(F.col("received_at"), F.col("trade_time")))
    return (t.where(F.col("lag_ms") > F.lit(1000 * threshold_seconds))
            .select("partition", "offset", "base", "trade_time", "received_at", "lag_ms"))


def payload_copies(valid: DataFrame) -> DataFrame:
    """Group valid trades by exact payload bytes; the earliest copy represents the group.

    Input needs ``value`` beside the message key.  The aggregation is partial, so a payload
    sent many times is combined map-side before the shuffle.
    """
    first = F.struct("received_at", "partition", "offset")
    agg = valid.groupBy("value").agg(
        F.min(first).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.first("base").alias("base"),
        F.first("trade_time").alias("trade_time"))
    return agg.select(F.col("_first.partition").alias("partition"),
                      F.col("_first.offset").alias("offset"),
                      F.col("_first.received_at").alias("received_at"),
                      "base", "trade_time", "copies")


def with_assets(trades: DataFrame, listing: DataFrame) -> DataFrame:
    """Left-join the asset listing on the exact asset id.

    No broadcast hint: the listing grows with the feed, so adaptive execution decides from
    its measured size whether to broadcast it or sort-merge.
    """
    assets = listing.select(F.col("asset_id"), "symbol", "name", "rank", "tracked")
    return (trades.join(assets, trades["base"] == assets["asset_id"], "left")
            .select("partition", "offset", "base", "symbol", "name", "rank", "tracked"))


def price_asof(trades: DataFrame, ticks: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Attach the latest usable tick of the same asset at or before each trade.

    Trades and ticks are stacked into one timeline per asset, ticks ordered before trades at
    equal times, and the last tick price is carried forward onto the trades.
    """
    t = trades.where(F.col("base").isNotNull()).select(
        "base", F.col("trade_time").alias("_time"), F.lit(1).alias("_kind"), "partition",
        "offset", F.lit(-1).alias("pos"), F.col("price_usd").alias("usd"),
        F.lit(None).cast("double").alias("_tick"), "trade_time")
    p = ticks.select("base", F.col("tick_time").alias("_time"), F.lit(0).alias("_kind"),
                     "partition", "offset", "pos", F.lit(None).cast("double").alias("usd"),
                     F.col("price").alias("_tick"),
                     F.lit(None).cast("timestamp").alias("trade_time"))
    order = ["_time", "_kind", "partition", "offset", "pos"]
    both = carry_forward(materialize(t.unionByName(p)), ["base"], order, "_tick", "_time",
                         bucket, out="feed_price")
    out = both.where(F.col("_kind") == 1)
    return out.select("partition", "offset", "base", "trade_time", "usd", "feed_price",
                      F.when((F.col("feed_price") != 0), F.lit(100.0) * (
                          F.col("usd") - F.col("feed_price")) / F.col("feed_price"))
                      .alias("deviation_pct"))


def fill_usd_prices(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Give trades without a USD price one: their price times the quote asset's latest feed price.

    Only trades that need it take part in the as-of match.  ``source`` is ``sent`` or ``derived``, or null
    where the price stays unknown.
    """
    wanted = ["partition", "offset", "base", "quote", "trade_time", "price"]
    missing = F.col("price_usd").isNull()
    sent = trades.where(~missing).select(*wanted, "price_usd", F.lit("sent").alias("source"))
    filled = price_at(trades.where(missing).select(*wanted), ticks, asset="quote", at="trade_time")
    usd = F.col("price") * F.col("feed_price")
    return sent.unionByName(filled.select(
        *wanted, usd.alias("price_usd"), F.when(usd.isNotNull(), F.lit("derived")).alias("source")))


def large_trade_aftermath(trades: DataFrame, ticks: DataFrame, min_usd: float = 10_000.0,
                          horizons: tuple[int, ...] = (1, 5, 15, 60)) -> DataFrame:
    """How the feed price moves within some minutes after large buys and sells, per asset.

    Trades without a price at their time are left out, and so are horizons that end after the last tick.
    """
    large = trades.where((F.col("volume") * F.col("price_usd") >= min_usd) & F.col("base").isNotNull()
                         & F.col("direction").isin("buy", "sell"))
    minutes = F.explode(F.array(*(F.lit(m) for m in (0, *horizons)))).alias("minutes")
    points = large.select("partition", "offset", "base", "direction", "trade_time", minutes).withColumn(
        "at", F.col("trade_time") + F.make_dt_interval(mins=F.col("minutes")))
    last = ticks.select(F.max("tick_time")).scalar()
    priced = price_at(points.where((F.col("minutes") == 0) | (F.col("at") <= last)), ticks)
    moves = (priced.groupBy("partition", "offset", "base", "direction").agg(
        F.max(F.when(F.col("minutes") == 0, F.col("feed_price"))).alias("before"),
        F.collect_list(F.struct("minutes", "feed_price")).alias("after"))
        .select("base", "direction", "before", F.inline("after")).where("minutes > 0 and before is not null"))
    move = 100 * (F.col("feed_price") - F.col("before")) / F.col("before")
    return moves.groupBy("base", "direction", F.col("minutes").alias("horizon_minutes")).agg(
        F.count("*").alias("trades"), F.avg(move).alias("mean_move_pct"),
        F.avg((move > 0).cast("int")).alias("rise_share"))


def anomaly_scores(trades: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Score each trade by how unusual its size, price and timing are for its asset.

    Three per-asset z-scores: ``size_z`` of the log USD size, ``price_z`` of the log ratio
    of the USD price to the median of the asset's trades in the same minute, and ``gap_z``
    of the log seconds since the asset's previous trade.  ``score`` is the root mean square
    of the z-scores a trade has.  Per-asset moments are one aggregate row per asset, joined
    back; the previous trade comes from the bucketed ordered scan.
    """
    t = materialize(trades.where(F.col("base").isNotNull())
                    .select("partition", "offset", "base", "trade_time", "volume", "price_usd"))
    minute = bucket_start(F.col("trade_time"), "1 minute")
    w = Window.partitionBy("base", "_minute")
    feats = (t.withColumn("_minute", minute)
             .withColumn("_median", F.median(F.when(F.col("price_usd") > 0, F.col("price_usd")))
                         .over(w))
             .withColumn("size_x", F.log(F.when(F.col("volume") * F.col("price_usd") > 0,
                                                F.col("volume") * F.col("price_usd"))))
             .withColumn("price_x", F.log(F.when(F.col("price_usd") > 0, F.col("price_usd"))
                                          / F.col("_median")))
             .drop("_minute", "_median"))
    prev = with_previous(feats, ["base"], TRADE_ORDER, ["trade_time"], "trade_time", bucket)
    gap = (F.unix_micros("trade_time") - F.unix_micros("prev_trade_time")) / F.lit(1e6)
    feats = prev.withColumn("gap_x", F.log1p(gap)).drop("prev_trade_time")
    names = ["size", "price", "gap"]
    stats = feats.groupBy("base").agg(
        *[F.avg(f"{n}_x").alias(f"{n}_m") for n in names],
        *[F.stddev_pop(f"{n}_x").alias(f"{n}_s") for n in names])
    out = feats.join(stats, "base")
    for n in names:
        out = out.withColumn(f"{n}_z", F.when(F.col(f"{n}_s") > 0, (F.col(f"{n}_x")
                                                                    - F.col(f"{n}_m"))
                                              / F.col(f"{n}_s")))
    zs = [F.col(f"{n}_z") for n in names]
    present = sum(F.when(z.isNotNull(), 1).otherwise(0) for z in zs)
    squares = sum(F.coalesce(z * z, F.lit(0.0)) for z in zs)
    return out.select("partition", "offset", "base", "trade_time", "size_z", "price_z", "gap_z",
                      F.when(present > 0, F.sqrt(squares / present)).alias("score"))
