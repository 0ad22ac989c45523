"""Table writers.

A :class:`TableSink` is a Spark format name plus options, so a job can write Parquet files
or a connector table (Cassandra, BigQuery, Kafka) without changing its transform.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


@dataclass
class TableSink:
    """Where a job writes: ``format`` (parquet, csv, kafka, a connector) and its options."""

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``; a storage error is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path`` with the given columns; empty if nothing has been written yet.

    A stream that has started without input leaves a folder that has no files to infer columns from.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, sink: TableSink, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the sink with the given save mode."""
    writer = df.write.format(sink.format).mode(mode)
    for key, value in sink.options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if sink.path is not None:
        writer.save(sink.path)
    else:
        writer.save()


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table; a rerun appends them again."""
    write_table(df, TableSink(path), "append", partition_by)


def write_snapshot_csv(df: DataFrame, root: str, key: str) -> str:
    """Write rows as the UTF-8, headered CSV snapshot folder ``<root>/<key>``, replacing it."""
    target = os.path.join(root, key)
    (df.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8")
     .option("escape", '"')
     .csv(target))
    return target


def publish_messages(df: DataFrame, sink: TableSink) -> None:
    """Append payloads to a topic without a key: Kafka when configured, else a folder.

    Only the ``value`` column is written, so the topic receives the bytes unchanged.
    """
    payload = df.select("value")
    if sink.format == "kafka":
        writer = payload.write.format("kafka")
        for key, value in sink.options.items():
            writer = writer.option(key, value)
        writer.save()
    else:
        payload.write.mode("append").format(sink.format).save(sink.path)


def append_market_history(df: DataFrame, path: str) -> None:
    """Append market history rows to the table at ``path``, partitioned by ``day``.

    A rerun appends the day again; a :class:`~tickwright.sinks.replaceable.ReplaceableTable`
    reloads a day instead.
    """
    rows = df if "day" in df.columns else df.withColumn("day", F.to_date("timestamp"))
    append_table(rows, path, ["day"])


def write_market_snapshot(df: DataFrame, root: str, day: str) -> str:
    """Write rows as the headered CSV snapshot of ``day`` (``<root>/<day>_markets.csv``)."""
    return write_snapshot_csv(df, root, f"{day}_markets.csv")
