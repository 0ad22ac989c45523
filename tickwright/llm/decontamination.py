"""Benchmark passages in training documents, also with replaced words.

A spaced seed hashes the words at some places of a short run and ignores the others, so a run
with another word at an ignored place keeps its hash.  Several masks cover different places.
Documents are scanned with a filter of the benchmark's seeds, the few that remain are joined with
the benchmark on the seeds, and each hit is verified word by word along its alignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwright.llm.filters import key_filter, may_contain
from tickwright.llm.hashing import PUNCTUATION, grouped, hashed_words, mix
from tickwright.llm.storage import stored

#: Places of a run that count (1) or are ignored (0).  Every overlap that counts as a leak, wherever
#: its replaced words are, agrees with at least one of them at some place.
MASKS = ("11101011", "11100100011", "1101100101", "111001001001", "11011000101", "110100111")
#: Benchmark items with fewer words must occur whole; the overlap that counts as a leak, in words.
LEAST_WORDS, LEAK_WORDS = 9, 13
#: Share of a shorter item's words that must be found.
LEAK_SHARE = 0.8


def words_needed(size: int) -> int:
    """How many words of an item with ``size`` words make a leak."""
    return size if size < LEAST_WORDS else min(LEAK_WORDS, int(np.ceil(LEAK_SHARE * size)))


def item_masks(size: int) -> tuple[str, ...]:
    """The masks by which an item with ``size`` words is found: a short one by all its words."""
    return MASKS if size >= LEAST_WORDS else ("1" * size,) if size else ()


def spaced_seeds(words: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All spaced-seed hashes of a text with the starts and ends of their runs."""
    hashes, places, ends = [], [], []
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, int(mask, 2), np.uint64)
            for i, counts in enumerate(mask):
                if counts == "1":
                    total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
            hashes.append(mix(total))
            places.append(np.arange(n))
            ends.append(places[-1] + len(mask))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(ends)


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Equal words in the best stretch of an alignment, and the stretch in the document.

    A replaced word costs as much as two equal ones bring.
    """
    start, end = max(0, -shift), min(len(item), len(document) - shift)
    equal = item[start:end] == document[start + shift:end + shift]
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -2))))
    lowest = np.minimum.accumulate(total)
    last = int(np.argmax(total - lowest))
    first = int(np.argmax(total[:last + 1] == lowest[last]))
    return int(equal[first:last].sum()), start + shift + first, start + shift + last


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id`` and ``item_id`` under
    their own names, ``matched_words``, and ``first_word`` and ``end_word`` in the document.

    Words are runs of letters and digits, A-Z in lower case.  A document contains an item if a
    stretch of it has ``LEAK_WORDS`` of the item's words in place, or ``LEAK_SHARE`` of a shorter
    item, or all words of an item below ``LEAST_WORDS`` words.  No such overlap is missed.  Null
    texts and items without words match nothing.  Repeated rows are each reported.
    """
    items = stored(benchmark.where(F.col(item_text).isNotNull())
                   .select(F.monotonically_increasing_id().alias("item"), F.col(item_column).alias("item_name"),
                           F.col(item_text).cast("binary").alias("item_text")), "benchmark-items")

    def item_seeds(batches):
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("item_text").to_pylist()):
                words = hashed_words([text], PUNCTUATION)[0]
                seeds, places, _ = spaced_seeds(words, item_masks(len(words)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(np.full(len(seeds), item)), pa.array(places),
                     pa.array(np.full(len(seeds), len(words)))], ["seed", "item", "item_place", "item_words"])

    seeds = stored(items.select("item", "item_text")
                   .mapInArrow(item_seeds, "seed long, item long, item_place long, item_words long"),
                   "benchmark-seeds")
    short = seeds.where(F.col("item_words") < LEAST_WORDS).select("item_words").distinct().collect()
    masks = (*MASKS, *(mask for row in short for mask in item_masks(row.item_words)))
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(seeds, "seed"))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("name"),
                             F.col(text_column).cast("binary").alias("text"))

    def scan(batches):
        for batch in batches:
            keep, found, places = [], [], []
            at = 0
            for group in grouped(batch.column("text").to_pylist()):
                words, bounds = hashed_words(group, PUNCTUATION)
                hashes, starts, ends = spaced_seeds(words, masks)
                hit = np.flatnonzero(may_contain(shared.value, hashes))
                owner = np.searchsorted(bounds, starts[hit], side="right") - 1
                within = ends[hit] <= bounds[owner + 1]
                hit, owner = hit[within], owner[within]
                for i in np.unique(owner):
                    mine = hit[owner == i]
                    keep.append(at + i)
                    found.append(hashes[mine].view(np.int64))
                    places.append(starts[mine] - bounds[i])
                at += len(group)
            if keep:
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(keep)).columns, pa.array(found, pa.list_(pa.int64())),
                     pa.array(places, pa.list_(pa.int64()))], [*batch.schema.names, "seeds", "places"])

    schema = texts.select("*", F.lit(None).cast("array<long>").alias("seeds"),
                          F.lit(None).cast("array<long>").alias("places")).schema
    suspects = stored(texts.mapInArrow(scan, schema), "benchmark-suspects")
    hits = (suspects.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
            .select("row", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place")))
    # An item that occurs whole needs only one of its places.
    shift = F.col("place") - F.col("item_place")
    aligned = (hits.join(seeds, "seed")
               .groupBy("row", "item", F.when(F.col("item_words") >= LEAST_WORDS, shift).alias("of"))
               .agg(F.max(shift).alias("shift")).drop("of"))

    def verify(batches):
        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for c in ("text", "item_text", "shift")}
            matched = []
            for text, item, shift in zip(*columns.values()):
                (words, bounds) = hashed_words([text, item], PUNCTUATION)
                item_words = words[bounds[1]:]
                equal, first, end = overlap(words[:bounds[1]], item_words, shift)
                matched.append((equal, first, end) if equal >= words_needed(len(item_words)) else (0, 0, 0))
            equal, first, end = (np.array([m[i] for m in matched], np.int64) for i in range(3))
            part = batch.select(["row", "name", "item", "item_name"])
            table = pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(equal), pa.array(first), pa.array(end)],
                [*part.schema.names, "matched_words", "first_word", "end_word"])
            yield table.filter(pa.array(equal > 0))

    pairs = aligned.join(suspects.select("row", "name", "text"), "row").join(items, "item")
    number = F.lit(0).cast("long")
    schema = pairs.select("row", "name", "item", "item_name", number.alias("matched_words"),
                          number.alias("first_word"), number.alias("end_word")).schema
    best = (pairs.select("row", "name", "item", "item_name", "text", "item_text", "shift")
            .mapInArrow(verify, schema).groupBy("row", "item")
            .agg(F.max_by(F.struct("name", "item_name", "matched_words", "first_word", "end_word"),
                          F.struct("matched_words", "first_word")).alias("best")))
    return best.select(F.col("best.name").alias(id_column), F.col("best.item_name").alias(item_column),
                       "best.matched_words", "best.first_word", "best.end_word")
