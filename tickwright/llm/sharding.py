"""Contiguous shards of near-equal byte size.

Rows are put in one global order and every row learns how many bytes and rows come before it: its
place within its range of the order plus the totals of the ranges before.  The running sum is
then cut at equal targets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.llm.storage import stored


def with_running_totals(rows: DataFrame, order: list[Column], size: Column) -> DataFrame:
    """Add ``bytes_before`` and ``rows_before`` in the global order of ``order``.

    Rows that are equal in ``order`` keep the order in which they were read.  Null sizes count as
    0.  The rows are dealt to ranges once and written; only one total per range is brought
    together after that.
    """
    clash = {"bytes_before", "rows_before", "_range", "_size", "_turn"} & set(rows.columns)
    if clash:
        raise ValueError(f"rename the columns {sorted(clash)} first")
    keys = [f"_key{i}" for i in range(len(order))] + ["_turn"]
    keyed = rows.withColumns({"_size": F.coalesce(size.cast("long"), F.lit(0)),
                              **dict(zip(keys, [*order, F.monotonically_increasing_id()]))})
    # Ties are dealt by their turn too, so that many equal keys do not meet in one task.
    dealt = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    dealt = dealt.withColumn("_range", F.spark_partition_id())
    schema = dealt.select("*", F.lit(0).cast("long").alias("bytes_before"),
                          F.lit(0).cast("long").alias("rows_before")).schema

    def add_up(batches):
        size_before = rows_before = 0
        for batch in batches:
            sizes = batch.column("_size").to_numpy()
            totals = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(size_before + totals - sizes),
                 pa.array(rows_before + np.arange(len(sizes)))],
                [*batch.schema.names, "bytes_before", "rows_before"])
            size_before += int(totals[-1]) if len(totals) else 0
            rows_before += len(sizes)

    placed = stored(dealt.mapInArrow(add_up, schema), "running-totals")
    totals = placed.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    # One row per range: as many as there are shuffle partitions, whatever the input's size.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows"))
    return (placed.join(F.broadcast(starts), "_range")
            .withColumns({"bytes_before": F.col("bytes_before") + F.col("_bytes"),
                          "rows_before": F.col("rows_before") + F.col("_rows")})
            .drop("_range", "_size", "_bytes", "_rows"))


def balanced_shards(rows: DataFrame, order: list[Column], size: Column, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within a shard) to every row.

    Each shard holds a contiguous stretch of the order.  Its bytes differ from an equal part of
    the total by less than the two rows at its ends, since a row belongs to the shard in which
    its middle byte falls.  Rows larger than a shard can leave others empty.
    """
    clash = {"shard", "slot"} & set(rows.columns)
    if clash:
        raise ValueError(f"rename the columns {sorted(clash)} first")
    placed = with_running_totals(rows.withColumn("_bytes_of_row", F.coalesce(size.cast("long"), F.lit(0))),
                                 order, F.col("_bytes_of_row"))
    total = placed.agg(F.max(F.col("bytes_before") + F.col("_bytes_of_row"))).first()[0] or 0
    middle = F.col("bytes_before") + F.col("_bytes_of_row") / 2
    shard = F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int")
    cut = placed.withColumn("shard", shard)
    first = cut.groupBy("shard").agg(F.min("rows_before").alias("_first"))
    return (cut.join(F.broadcast(first), "shard")
            .withColumn("slot", F.col("rows_before") - F.col("_first"))
            .select(*rows.columns, "shard", "slot"))
