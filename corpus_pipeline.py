"""Training corpus from raw documents: good texts, without near copies and benchmark passages, mixed
to source weights and dealt to shards.

Every stage takes the rows that the one before kept.  `run` writes each stage's result to the
session's checkpoint folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.llm import stages
from tickwright.llm.storage import stored

STAGES = [
    ("quality classifier", stages.keep_good_texts),
    ("near-duplicate removal", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("source mix", stages.mix_sources),
    ("sharding", stages.deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
