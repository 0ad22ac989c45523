"""A market index: the value of a basket of assets that is divided anew every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickwright.functions.time import bucket_start
from tickwright.operators.price_analytics import feed_price_before
from tickwright.operators.sequence import materialize


def market_index(ticks: DataFrame, volumes: DataFrame, start: float = 100.0) -> DataFrame:
    """``level`` and number of ``assets`` of the basket for every hour with a tick, from its first purchase on.

    ``volumes`` has ``day``, ``base`` and ``volume`` of the assets that may be held.  At the start of each day the
    whole value goes to the assets with a volume above 0 and an earlier price, in proportion to their
    volume; a day without such an asset changes nothing.  ``ticks`` have positive prices.

    The value at a purchase follows from the growth between the purchases before it, so the days do not
    have to be computed one after the other.  All tables here have a row per asset and day or hour.
    """
    assets = volumes.agg(F.collect_set("base")).scalar()
    # Every asset at every day, since what is held until then is valued at that moment.
    days = volumes.select("day").distinct().withColumn("held", assets).select("day", F.explode("held").alias("base"))
    prices = materialize(feed_price_before(days.select("base", F.to_timestamp("day").alias("at")), ticks)
                         .select(F.to_date("at").alias("day"), "base", F.col("feed_price").alias("price")))
    bought = (volumes.where("volume > 0").join(prices, ["day", "base"]).where("price is not null")
              .withColumn("share", F.col("volume") / F.sum("volume").over(Window.partitionBy("day")))
              .select("day", "base", (F.col("share") / F.col("price")).alias("units")))
    # One row per day with a purchase.
    in_order = Window.orderBy("day")
    purchases = materialize(bought.select("day").distinct().withColumn("next", F.lead("day").over(in_order)))
    bought = materialize(bought.join(purchases, "day"))
    growth = (bought.join(prices.select(F.col("day").alias("next"), "base", "price"), ["next", "base"])
              .groupBy("day").agg(F.log(F.sum(F.col("units") * F.col("price"))).alias("growth")))
    before = F.sum("growth").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    values = purchases.join(growth, "day", "left").select(
        "day", "next", (F.lit(start) * F.exp(F.coalesce(before, F.lit(0.0)))).alias("value"))
    hours = ticks.select(bucket_start(F.col("tick_time"), "1 hour").alias("hour_start")).distinct().withColumn(
        "date", F.to_date("hour_start"))
    last = hours.agg(F.max("date")).scalar()
    until = F.greatest(F.coalesce(F.date_sub("next", 1), last), F.col("day"))
    held = (values.withColumn("date", F.explode(F.sequence("day", until))).join(hours, "date")
            .join(bought.select("day", "base", "units"), "day")
            .withColumn("at", F.col("hour_start") + F.expr("INTERVAL 1 HOUR")))
    latest = feed_price_before(held.select("base", "at"), ticks)
    return held.join(latest, ["base", "at"]).groupBy("hour_start").agg(
        (F.first("value") * F.sum(F.col("units") * F.col("feed_price"))).alias("level"), F.count("*").alias("assets"))
