"""Parquet tables whose partitions are replaced together and at once.

Every partition has two slots.  New content goes to the slot that readers do not use, and then a
pointer, written as one file, names the slots that hold the table from now on.  Readers follow the
newest pointer, so they see all replaced partitions at the same moment and never half of them, and a
partition without new rows vanishes.  A slot is overwritten when its partition is replaced again:
old content needs no cleaning, and a reader has until the second next change to finish.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tickwright.sinks.tables import table_exists


class ReplaceableTable:
    """A table at ``path``, partitioned by the columns ``partition_by``, with one writer at a time.

    Every change has a version number.  Writing a version again starts from the version before it,
    so a repeated change gives the same table.
    """

    def __init__(self, path: str, partition_by: list[str]):
        self.partition_by = partition_by
        self._rows = os.path.join(path, "rows")
        self._pointers = os.path.join(path, "pointers")
        self._columns = os.path.join(path, "columns")

    def exists(self, spark: SparkSession) -> bool:
        return table_exists(spark, self._columns)

    def create(self, like: DataFrame) -> None:
        """Store the table's columns, if it has none yet, so that it can be read before any row is written."""
        if not self.exists(like.sparkSession):
            like.where("false").coalesce(1).write.mode("overwrite").parquet(self._columns)

    def _schema(self, spark: SparkSession) -> T.StructType:
        return spark.read.parquet(self._columns).schema

    def _stored(self, spark: SparkSession) -> DataFrame:
        """All rows of both slots, with the slot and the change that wrote them."""
        schema = T.StructType([*self._schema(spark).fields, T.StructField("_written", T.StringType()),
                               T.StructField("_slot", T.IntegerType())])
        return spark.read.schema(schema).parquet(self._rows)

    def _pointer(self, spark: SparkSession, before: int | None = None) -> tuple[int, int, DataFrame]:
        """Version and place of the newest pointer (older than ``before``), and the partitions it names."""
        fields = [self._schema(spark)[c] for c in self.partition_by]
        schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in fields),
                               T.StructField("_slot", T.IntegerType()), T.StructField("_written", T.StringType())])
        if table_exists(spark, self._pointers):
            pointers = spark.read.parquet(self._pointers)
            # There are two pointers at most.
            found = [tuple(r) for r in pointers.select("version", "place").distinct().collect()
                     if before is None or r["version"] < before]
            if found:
                version, place = max(found)
                return version, place, pointers.where(
                    (F.col("place") == place) & F.col("_slot").isNotNull()).select(*schema.names)
        return -1, 1, spark.createDataFrame([], schema)

    def _same(self, left: DataFrame, right: DataFrame) -> Column:
        return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in self.partition_by])

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as of its newest version, or as it was before version ``before``."""
        version, _, named = self._pointer(spark, before)
        if version < 0:
            return spark.read.parquet(self._columns)
        rows = self._stored(spark)
        current = (rows["_slot"] == named["_slot"]) & (rows["_written"] == named["_written"])
        return rows.join(named, self._same(rows, named) & current, "left_semi").select(
            *self._schema(spark).names)

    def replace(self, rows: DataFrame, partitions: DataFrame | None = None, version: int | None = None) -> None:
        """Make ``rows`` the whole content of ``partitions`` and leave all other partitions as they are.

        ``partitions`` has the partition columns and defaults to those that ``rows`` has; one that gets
        no rows is emptied.  ``rows`` may be derived from the table itself.
        """
        spark = rows.sparkSession
        self.create(rows)
        last, place, named = self._pointer(spark, version)
        written = F.lit(uuid.uuid4().hex)

        def placed(df):
            unused = F.coalesce(1 - named["_slot"], F.lit(0)).alias("_slot")
            return df.join(named, self._same(df, named), "left").select(
                *[df[c] for c in df.columns], written.alias("_written"), unused)

        (placed(rows).hint("rebalance", *self.partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by, "_slot").parquet(self._rows))
        if partitions is None:
            changed = self._stored(spark).where(F.col("_written") == written)
        else:
            changed = placed(partitions.select(*self.partition_by))
        changed = changed.select(*named.columns).distinct()
        kept = named.join(changed, self._same(named, changed), "left_anti")
        # A row without a slot keeps the version even if no partition is named.
        mark = spark.createDataFrame([(None,) * len(named.columns)], named.schema)
        (kept.unionByName(changed).unionByName(mark)
         .withColumn("version", F.lit(last + 1 if version is None else version).cast("long")).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(self._pointers, f"place={1 - place}")))

    def merge(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Upsert ``rows`` by ``keys``, which must determine the partition, and return the table.

        Stored rows of other keys stay.  Only the partitions of ``rows`` are read and rewritten; the
        first merge writes the rows as they come.
        """
        spark = rows.sparkSession
        if not self.exists(spark):
            self.replace(rows)
            return self.read(spark)
        parts = rows.select(*self.partition_by).distinct()
        current = self.read(spark)
        kept = (current.join(parts, self._same(current, parts), "left_semi")
                .join(rows.select(*keys), keys, "left_anti"))
        self.replace(kept.unionByName(rows.select(*current.columns)), parts)
        return self.read(spark)
