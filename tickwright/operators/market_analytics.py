"""Operators over market history rows (see :func:`tickwright.operators.markets.snapshot_rows`).

Every volume is a reported 24-hour total, so results are computed per snapshot day and never
summed across days.  Ranking and share windows run over per-day aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.operators.graph import component_labels
from tickwright.operators.trades import select_asset


def _sum_volume() -> Column:
    return F.sum("volume_usd_24_hr")


def _share(part: str, total: Column) -> Column:
    return F.when(total != 0, F.lit(100.0) * F.col(part) / total)


def exchange_summary(rows: DataFrame, day: Column, asset: str | None = None) -> DataFrame:
    """Per asset and exchange of one day: pairs, USD volume and volume-weighted price."""
    r = select_asset(rows.where(F.col("day") == day), asset)
    both = F.col("volume_usd_24_hr").isNotNull() & F.col("price_usd").isNotNull()
    agg = r.groupBy("base", "exchange").agg(
        F.count(F.lit(1)).alias("pairs"),
        _sum_volume().alias("volume_usd"),
        F.sum(F.when(both, F.col("volume_usd_24_hr") * F.col("price_usd"))).alias("_pv"),
        F.sum(F.when(both, F.col("volume_usd_24_hr"))).alias("_v"))
    return agg.select("base", "exchange", "pairs", "volume_usd",
                      F.when(F.col("_v") != 0, F.col("_pv") / F.col("_v")).alias("price_usd"))


def cross_exchange_spread(rows: DataFrame) -> DataFrame:
    """Per day and pair quoted on two or more exchanges: the USD price spread."""
    r = rows.where(F.col("price_usd") > 0)
    agg = r.groupBy("day", "base", "quote").agg(
        F.countDistinct("exchange").alias("exchanges"),
        F.min("price_usd").alias("min_price"), F.max("price_usd").alias("max_price"))
    return (agg.where(F.col("exchanges") >= 2)
            .withColumn("spread_pct", F.lit(100.0) * (F.col("max_price") - F.col("min_price"))
                        / F.col("min_price")))


def exchange_market_share(rows: DataFrame) -> DataFrame:
    """Each exchange's share of the day's reported volume, ranked within the day."""
    per = rows.groupBy("day", "exchange").agg(_sum_volume().alias("volume_usd"))
    day_total = F.sum("volume_usd").over(Window.partitionBy("day"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(
        F.col("volume_usd").desc_nulls_last(), F.col("exchange").asc_nulls_last()))
    return per.select("day", "exchange", "volume_usd",
                      _share("volume_usd", day_total).alias("share_pct"),
                      rank.alias("rank"))


def exchange_volume_trend(rows: DataFrame) -> DataFrame:
    """Day-over-day change of each exchange's reported volume for each asset."""
    per = rows.groupBy("exchange", "base", "day").agg(_sum_volume().alias("volume_usd"))
    w = Window.partitionBy("exchange", "base").orderBy("day")
    out = per.withColumn("prev_volume_usd", F.lag("volume_usd").over(w))
    return out.withColumn("change_pct", F.when(F.col("prev_volume_usd") != 0, F.lit(100.0) * (
        F.col("volume_usd") - F.col("prev_volume_usd")) / F.col("prev_volume_usd")))


def volume_percent_check(rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per day and asset: reported shares against shares computed from the volumes."""
    w = Window.partitionBy("day", "base")
    total = F.sum("volume_usd_24_hr").over(w)
    r = rows.withColumn("_computed", F.when(total != 0, F.lit(100.0) * F.col("volume_usd_24_hr")
                                            / total))
    bad = (F.col("volume_percent").isNotNull() & F.col("_computed").isNotNull()
           & (F.abs(F.col("volume_percent") - F.col("_computed")) > tolerance))
    return r.groupBy("day", "base").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("volume_percent").alias("reported_pct"),
        F.count(F.when(bad, 1)).alias("mismatched"))


def listing_changes(rows: DataFrame) -> DataFrame:
    """Markets listed or delisted between consecutive calendar days that both have rows."""
    markets = rows.select("day", "exchange", "base", "quote").distinct()
    days = rows.select("day").distinct()
    key = ["exchange", "base", "quote"]
    shifted = markets.withColumn("day", F.date_add("day", 1))

    def absent(left, right):
        cond = [left["day"] == right["day"]] + [left[k].eqNullSafe(right[k]) for k in key]
        return left.join(right, cond, "left_anti")

    has_prev = days.withColumn("day", F.date_add("day", 1)).join(days, "day", "left_semi")
    listed = absent(markets, shifted).join(has_prev, "day", "left_semi") \
        .withColumn("change", F.lit("listed"))
    delisted = absent(shifted, markets).join(has_prev, "day", "left_semi") \
        .withColumn("change", F.lit("delisted"))
    return listed.unionByName(delisted).select("day", *key, "change")


def top_exchanges(rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` exchanges with the most reported volume per asset and day."""
    per = rows.groupBy("day", "base", "exchange").agg(_sum_volume().alias("volume_usd"))
    w = Window.partitionBy("day", "base").orderBy(F.col("volume_usd").desc_nulls_last(),
                                                  F.col("exchange").asc_nulls_last())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "base", "rank", "exchange", "volume_usd"))


def quote_currency_mix(rows: DataFrame) -> DataFrame:
    """Split of each asset's daily reported volume across quote currencies."""
    per = rows.groupBy("day", "base", "quote").agg(_sum_volume().alias("volume_usd"))
    total = F.sum("volume_usd").over(Window.partitionBy("day", "base"))
    return per.withColumn("share_pct", _share("volume_usd", total))


def market_dominance(rows: DataFrame) -> DataFrame:
    """Each asset's share of all reported volume per day."""
    per = rows.groupBy("day", "base").agg(_sum_volume().alias("volume_usd"))
    total = F.sum("volume_usd").over(Window.partitionBy("day"))
    return per.withColumn("dominance_pct", _share("volume_usd", total))


def pair_edges(rows: DataFrame) -> DataFrame:
    """Undirected asset-to-asset edges (``src``, ``dst``) from traded pairs, both ways.

    Every non-null asset text also gets a self edge, so an asset whose pair partner is
    missing is still a node (a component of its own).
    """
    pairs = rows.where(F.col("base").isNotNull() & F.col("quote").isNotNull()) \
        .select(F.col("base").alias("src"), F.col("quote").alias("dst"))
    nodes = rows.select(F.col("base").alias("n")).unionByName(
        rows.select(F.col("quote").alias("n"))).where(F.col("n").isNotNull())
    selves = nodes.select(F.col("n").alias("src"), F.col("n").alias("dst"))
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.unionByName(selves).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Nodes without an edge to another node are components of their own.
    """
    nodes = edges.select(F.col("src").alias("node")).distinct()
    return (nodes.join(component_labels(edges), "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))


def component_table(labels: DataFrame) -> DataFrame:
    """One row per node: ``asset``, ``component`` (its label) and the component's size."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("asset"),
                                              F.col("label").alias("component"), "size")
