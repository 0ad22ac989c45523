"""Stages of the training corpus: each takes documents and returns those it keeps.

Every stage is a function of the session, the documents of the stage before and the folder with the
tables.  All but the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.llm import decontamination, jobs, mixing, quality, sharding, similar_texts
from tickwright.llm.storage import stored

#: Documents with a lower quality score are dropped.
LEAST_QUALITY = 0.3
#: Bytes and number of shards.
SHARDS = 8


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled good ones."""
    good = (jobs.table(spark, sf_dir, "labels").where("quality = 1")
            .select(F.col("doc_id").alias("good_id")).distinct())
    rows = docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("good_id"), "left")
    model = quality.train_quality(rows, F.col("good_id").isNotNull())
    scored = quality.score_quality(docs, model, name="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key ``_row`` of their own, since ids may be null or repeated.

    They are written with it, because Spark may number the rows differently when it reads them again.
    """
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near copies, keep one with the smallest id; null comes last."""
    rows = _with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("place")
    groups = similar_texts.similar_texts(rows.select(place, "text"), "place")
    others = stored(groups.where("component_id._row != place._row").select("place._row"), "near-copies")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Documents are told apart by id and text, so rows without an id, or with the same one, are judged
    on their own, and the documents need not be written again with keys.
    """
    key = F.struct(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    leaks = decontamination.benchmark_leaks(docs.select(key.alias("_document"), "text"),
                                            jobs.table(spark, sf_dir, "benchmark"), "_document")
    leaked = stored(leaks.select("_document.*").distinct(), "leaked-documents")
    same = docs["doc_id"].eqNullSafe(leaked["_id"]) & (F.xxhash64(docs["text"]) == leaked["_text"])
    return docs.join(leaked, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares of words."""
    sized = stored(docs.select(F.col("doc_id").alias("id"), "source",
                               jobs.word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mixing.with_repeats(docs, jobs.mix_plan(sized), "doc_id", "source", jobs.MIX_SEED)
    return mixing.repeated_rows(mixed.select(*docs.columns, "repeats"), "repeats")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``: contiguous shards of near-equal text bytes in order of the ids."""
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 1
    return sharding.balanced_shards(docs, [F.col("doc_id")], size, SHARDS)
