"""Reader for stored daily market snapshots (headered CSV folders).

A day's snapshot is the folder ``YYYY-MM-DD_markets.csv`` holding one or more CSV part
files.  Fields are bound by position with an explicit schema, so header names never matter
and nothing is inferred.  Lines whose field count is not eight land in the corrupt-record
column, which the loader uses to reject the day.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tickwright.schemas import CORRUPT_FIELD, MARKET_FIELDS

SNAPSHOT_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in MARKET_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType())])

# The same schema as DDL text, for ``from_csv`` over stored lines.
SNAPSHOT_TEXT_DDL = ", ".join(f"{f.name} STRING" for f in SNAPSHOT_TEXT_SCHEMA.fields)


def snapshot_folder_name(day_text: str) -> str:
    """Folder name of the snapshot of one day, ``YYYY-MM-DD_markets.csv``."""
    return f"{day_text}_markets.csv"


def snapshot_day_of_file(file_name: Column) -> Column:
    """The snapshot date a stored file name starts with (``YYYY-MM-DD_markets.csv/...``)."""
    return F.to_date(F.substring(file_name, 1, 10), "yyyy-MM-dd")


def read_market_snapshot(spark: SparkSession, root: str, day_text: str) -> DataFrame:
    """Read one day's snapshot folder with the positional text schema.

    Returns the eight fields as text plus the corrupt-record column; a line with other than
    eight fields carries its raw text there.
    """
    path = os.path.join(root, snapshot_folder_name(day_text))
    return (spark.read.schema(SNAPSHOT_TEXT_SCHEMA)
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("columnNameOfCorruptRecord", CORRUPT_FIELD)
            .option("enforceSchema", "true")
            .option("recursiveFileLookup", "true")
            .csv(path))
