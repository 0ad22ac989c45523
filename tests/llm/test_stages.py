"""Corpus stages on documents with repeated and null ids.  All texts are made up for the tests."""

import os
import random

from tickwright.llm import stages


def _text(rng, n=40):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_one_row_of_each_group_stays(spark, scratch):
    rng = random.Random(11)
    same, near, clean, unnamed = (_text(rng) for _ in range(4))
    rows = [(1, same, "a"), (1, same, "a"), (1, same, "b"), (2, near, "a"), (3, near + " end", "a"),
            (3, clean, "a"), (None, near, "a"), (None, unnamed, "a"), (None, unnamed, "a"), (None, None, "a"),
            (None, None, "a")]
    kept = stages.keep_one_of_each_group(spark, _documents(spark, rows), scratch)
    assert kept.columns == ["doc_id", "text", "source"]
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(1, same), (2, near), (3, clean), (None, unnamed), (None, None), (None, None)], key=str)


def test_only_leaked_rows_are_dropped(spark, scratch):
    rng = random.Random(12)
    item, clean, other = _text(rng, 20), _text(rng), _text(rng)
    leaked = f"{_text(rng)} {item} {_text(rng)}"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    rows = [(1, leaked, "a"), (1, clean, "a"), (None, leaked, "a"), (None, other, "a"), (2, leaked, "a")]
    kept = stages.drop_benchmark_leaks(spark, _documents(spark, rows), scratch)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, clean), (None, other)], key=str)
