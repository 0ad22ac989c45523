"""What text filters remove, alone and after each other.

Five filters judge every document: A too few words, B too few distinct words, C too many capitals,
D characters of markup or code, E the text of an earlier document.  A document's failures are kept as
a string of these letters, so that every order of the filters can be replayed from the number of
documents with each set of failures.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickwright.llm.storage import stored
from tickwright.llm.tries import smaller_ids

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKS = re.compile(rb"[#$%&*|]")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: UTF-8 bytes that continue a character.
_CONTINUED = bytes(range(0x80, 0xC0))
#: Bytes of distinct text and number of ids that a task gathers before it passes them on.
GATHERED_BYTES, GATHERED_IDS = 32 << 20, 1 << 20
_LAST = np.iinfo(np.int64).max


def text_failures(text: bytes) -> str:
    """The filters A to D that a UTF-8 text fails; they need no other text."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    tests = {"A": len(words) < LEAST_WORDS,
             "B": 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
             "C": 100 * capitals > MOST_CAPITALS_PERCENT * len(text.translate(None, _CONTINUED)),
             "D": MARKS.search(text) is not None}
    return "".join(letter for letter, failed in tests.items() if failed)


def _gathered(rows: DataFrame) -> DataFrame:
    """Equal texts of a task as one row: ``text``, ``failed``, smallest ``id`` and all ``members``.

    So a text that very many documents share reaches the tries once per task, not once per document.
    """
    def gather(batches):
        held: dict[bytes, list] = {}
        size = ids = 0
        for batch in batches:
            for id, part, text in zip(*(batch.column(c).to_pylist() for c in ("id", "part", "text"))):
                members = held.get(text)
                if members is None:
                    members = held[text] = []
                    size += len(text)
                members.append({"id": id, "part": part})
                ids += 1
                if size >= GATHERED_BYTES or ids >= GATHERED_IDS:
                    yield batch_of(held)
                    held, size, ids = {}, 0, 0
        if held:
            yield batch_of(held)

    def batch_of(held):
        least = [min(_LAST if m["id"] is None else m["id"] for m in members) for members in held.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.binary()), pa.array(map(text_failures, held), pa.string()),
             pa.array(least, pa.int64()),
             pa.array(held.values(), pa.list_(pa.struct([("id", pa.int64()), ("part", pa.string())])))],
            ["text", "failed", "id", "members"])

    return rows.mapInArrow(
        gather, "text binary, failed string, id long, members array<struct<id: long, part: string>>")


def filter_failures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    part_column: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``failed`` for every document: the letters of the filters that it fails.

    Ids are whole numbers.  A document fails E if another one with a smaller id has the same text;
    rows that share the smallest id pass, and a null id comes after all others.  A null text is
    empty, a null part an empty string.  Other columns have no effect.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"),
                            F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                            F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    texts = stored(_gathered(rows).withColumn("key", F.monotonically_increasing_id()), "gathered-texts")
    earlier = smaller_ids(texts)
    members = (texts.select("key", "failed", F.col("id").alias("least"), "members").join(earlier, "key", "left")
               .select("failed", F.coalesce("smallest", "least").alias("least"), F.inline("members")))
    repeated = F.coalesce("id", F.lit(_LAST)) > F.col("least")
    return members.select("id", "part", F.concat("failed", F.when(repeated, "E").otherwise("")).alias("failed"))


def filter_interactions(failures: DataFrame, losses: dict[str, str]) -> DataFrame:
    """Replay all orders of the filters: one row per ``part``, ``filter_order`` and ``step``.

    ``failures`` has ``part``, ``failed`` and the boolean columns named in ``losses``, which maps each
    to the column that counts the removed documents with it.  Counts per row: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter but gone before), ``unique_fails``
    (failing no other filter) and ``shapley``, the filter's removals over all orders.
    """
    marks = [F.coalesce(F.col(name), F.lit(False)).alias(name) for name in losses]
    # At most 32 sets of failures per part and combination of marks, whatever the number of documents.
    counts = failures.select("part", "failed", *marks).groupBy("part", "failed", *losses).agg(
        F.count("*").alias("n"))
    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(FILTERS)))
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", F.expr("substring(filter_order, step, 1)"))
             .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') != failed")))
    fails = F.contains("failed", "own")
    removed = fails & ~F.col("gone")

    def documents(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (steps.groupBy("part", "filter_order", "step", "own").agg(
        documents(~fails & ~F.col("gone")).alias("kept"), documents(removed).alias("removed"),
        documents(fails & F.col("gone")).alias("redundant"),
        documents(F.col("failed") == F.col("own")).alias("unique_fails"),
        *[documents(removed & F.col(name)).alias(count) for name, count in losses.items()])
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own"))
