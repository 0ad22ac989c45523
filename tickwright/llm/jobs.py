"""Jobs over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickwright.llm import (decontamination, filter_audit, language, licences, mixing, neighbours, quality,
                             repeats, sharding, similar_texts as similar, toxicity, url_filter)
from tickwright.llm.storage import stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def _labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    """``doc_id`` and one ``label`` for each labelled document."""
    return (table(spark, root, "labels").where(F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(label).alias("label")))


def _scored(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest id of its group."""
    return similar.similar_texts(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; learned without the labels of one document in five."""
    held_out = _fold(5) == 0
    rows = (table(spark, root, "documents").select("doc_id", "text")
            .join(_labels(spark, root, "quality"), "doc_id", "left").where(~held_out))
    model = quality.train_quality(rows, F.col("label") == 1)
    documents = table(spark, root, "documents").select("doc_id", "text")
    return _scored(quality.score_quality(documents, model, name="score"), held_out)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; learned without the labels of one document in four."""
    held_out = _fold(4) == 2
    labels = (_labels(spark, root, "toxic").where(~held_out)
              .select("doc_id", (F.col("label") == 1).alias("toxic")))
    documents = table(spark, root, "documents").select("doc_id", "text")
    weights = toxicity.train_toxicity(documents, labels)
    return _scored(toxicity.score_toxicity(documents, weights, name="score"), held_out)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the place of the overlap."""
    return decontamination.benchmark_leaks(table(spark, root, "documents"),
                                           table(spark, root, "benchmark"))


#: The site rules that pages are judged by; the longest one that fits decides.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page; decisions follow canonical links and redirects."""
    pages = table(spark, root, "pages")
    judged = url_filter.filter_urls(pages.select("page_id", "url"), url_filter.declared_links(pages),
                                    URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


MIX_SEED = 2024


def word_count(text: Column) -> Column:
    """Number of runs of anything but space, tab, line feed, vertical tab, form feed, return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_weights(sized: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 in turn over the sources by name, null last."""
    names = sized.select("source").distinct()
    placed = sharding.with_running_totals(names, [F.col("source").isNull(), F.col("source")], F.lit(1))
    return placed.select("source", F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)),
                                                (F.col("rows_before") % 3 + 1).cast("int")).alias("weight"))


def mix_plan(sized: DataFrame) -> DataFrame:
    """A mix of one and a half times all words, with no source taken more than twice."""
    return mixing.plan_mix(sized, source_weights(sized), share=1.5, epochs=2.0, seed=MIX_SEED)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    documents = table(spark, root, "documents").select("doc_id", "source", "text")
    sized = stored(documents.select(F.col("doc_id").alias("id"), "source",
                                           word_count(F.col("text")).alias("size")), "document-sizes")
    taken = mixing.with_repeats(sized, mix_plan(sized), "id", "source", MIX_SEED)
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("repeats")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight contiguous shards of near-equal bytes over all documents in order of their ids."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = sharding.balanced_shards(rows, [F.col("doc_id"), F.col("text_crc32")], F.col("size"), 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur again."""
    kept = repeats.without_repeats(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; learned without the labels of one document in four."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = language.train_languages(documents, F.when(~held_out, F.col("lang")))
    found = language.detect_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document, with the places where the main ones are named."""
    found = licences.find_licences(table(spark, root, "documents"))
    return licences.licence_report(found, range(len(licences.NAMES)))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order, per language, with the good and toxic texts lost."""
    failures = filter_audit.filter_failures(table(spark, root, "documents"))
    labels = table(spark, root, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_audit.filter_interactions(failures.join(labels, "id", "left"),
                                            {"good": "good_lost", "toxic": "toxic_lost"})
