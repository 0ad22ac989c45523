"""Tables that bring all feeds together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.operators.index import market_index
from tickwright.operators.markets import snapshot_rows
from tickwright.operators.price_analytics import closes
from tickwright.operators.prices import TICK_ORDER, price_ticks, select_feed, tracked_assets, usable_ticks
from tickwright.operators.sequence import materialize
from tickwright.operators.trades import valid_trades, with_notional
from tickwright.session import run_folder, use_utc
from tickwright.sinks.replaceable import ReplaceableTable
from tickwright.sources import tables


def asset_days(trades: DataFrame, ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """One row per day and asset that any of the feeds covers.

    Each feed is aggregated to a row per day and asset before they are joined.  A snapshot reports
    the 24 hours before its day, so it belongs to the day before.
    """
    traded = with_notional(trades).groupBy(F.to_date("trade_time").alias("day"), "base").agg(
        F.count("*").alias("trades"), F.sum("notional").alias("trade_usd"))
    order = F.struct(*TICK_ORDER)
    priced = ticks.groupBy(F.to_date("tick_time").alias("day"), "base").agg(
        F.min_by("price", order).alias("feed_open"), F.max_by("price", order).alias("feed_close"))
    reported = markets.groupBy(F.date_sub("day", 1).alias("day"), "base").agg(
        F.sum("volume_usd_24_hr").alias("reported_usd"), F.count_distinct("exchange").alias("exchanges"))
    key = ["day", "base"]
    both = traded.where("base is not null").join(priced, key, "full").join(
        reported.where("base is not null"), key, "full")
    return both.select(*key, F.coalesce("trades", F.lit(0)).alias("trades"), "trade_usd", "feed_open", "feed_close",
                       "reported_usd", "exchanges")


def asset_daily_mart(spark: SparkSession, root: str, day=None, target: str | None = None) -> DataFrame:
    """The daily close: trades, feed prices and reported volume of every asset and day.

    Writes the table at ``target``, partitioned by day, and returns it.  With ``day`` only that day is
    computed; its rows replace those of earlier runs, and all other days stay.
    """
    use_utc(spark)
    rows = asset_days(valid_trades(tables.trade_messages(spark, root), ["base", "volume", "price_usd"]),
                      usable_ticks(price_ticks(tables.price_messages(spark, root))),
                      snapshot_rows(tables.market_csv_lines(spark, root)))
    mart = ReplaceableTable(target or os.path.join(run_folder(spark, "asset_daily_mart"), "mart"), ["day"])
    if day is None:
        mart.replace(rows)
    else:
        chosen = F.to_date(F.lit(str(day)))
        mart.replace(rows.where(F.col("day") == chosen), spark.range(1).select(chosen.alias("day")))
    return mart.read(spark)


def market_index_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The tracked assets as one number per hour: a basket divided by reported volume every day."""
    use_utc(spark)
    tracked = tracked_assets(tables.coin_assets(spark, root))
    ticks = select_feed(usable_ticks(price_ticks(tables.price_messages(spark, root))), tracked)
    # The last price of an hour stands for the hour, so an hour that ends at 0 or below has none.
    hourly = closes(ticks, "1 hour", "tick_time").where("close > 0").select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit(0).alias("pos"), "base", "tick_time",
        F.col("close").alias("price"))
    reported = select_feed(snapshot_rows(tables.market_csv_lines(spark, root)), tracked)
    volumes = reported.groupBy("day", "base").agg(F.sum("volume_usd_24_hr").alias("volume"))
    return market_index(materialize(hourly), materialize(volumes))
