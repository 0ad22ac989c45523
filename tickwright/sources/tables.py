"""Batch readers for the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a data folder.  Readers
return the columns as stored; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


MESSAGE_KEY = ["partition", "offset"]


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition an input by ``keys`` when its scan has fewer splits than the cluster
    runs tasks in parallel (for example one large row group).

    Large inputs already scan in many tasks and are left alone, so they never pay for a
    shuffle of the raw rows; a small or unsplittable input is spread so that parsing runs
    in parallel, and the de-duplication on the same keys then needs no further exchange.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *keys)
    return df


def _messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = read_table(spark, root, name)
    # Broker times are instants; keep them as session-zone TIMESTAMP (the session is UTC).
    out = df.select("partition", "offset",
                    F.col("received_at").cast("timestamp").alias("received_at"), "value")
    return spread(out, MESSAGE_KEY)


def trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages of the trade topic: partition, offset, received_at, value."""
    return _messages(spark, root, "trade_messages")


def price_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored messages of the price topic: partition, offset, received_at, value."""
    return _messages(spark, root, "price_messages")


def market_responses(spark: SparkSession, root: str) -> DataFrame:
    """HTTP responses of the daily market collection: asset, status, body, fetched_at."""
    df = read_table(spark, root, "market_responses")
    return df.select("asset", "status", "body",
                     F.col("fetched_at").cast("timestamp").alias("fetched_at"))


def market_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot files as lines: file_name, line_no, line."""
    return read_table(spark, root, "market_csv_lines").select("file_name", "line_no", "line")


def coin_assets(spark: SparkSession, root: str) -> DataFrame:
    """The asset listing: asset_id, symbol, name, rank, tracked, listed_at."""
    df = read_table(spark, root, "coin_assets")
    return df.select("asset_id", "symbol", "name", "rank", "tracked",
                     F.col("listed_at").cast("timestamp").alias("listed_at"))
