"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as compressed Parquet and return the written table.

    Later steps read the table instead of repeating the work behind it, and a lost executor
    costs no more than the tasks it was running.  Use it for wide rows, where the uncompressed
    files of ``DataFrame.checkpoint`` would take more disk than the input.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
