"""Long byte strings that occur more than once in a corpus, and texts without them.

The method is a suffix sort that is spread over the cluster.  Any string of the wanted length
belongs to the anchor inside it: the block of bytes with the smallest hash.  Equal strings have
equal anchors at equal places, so only suffixes that begin around anchors which occur at least
twice can repeat, and a single look at the anchors drops most text.  The remaining suffixes are
range-partitioned by their leading token, the anchor, with sampled splitters, and sorted within
each range; neighbours that agree over the wanted length are repeats.  Equal tokens are never
split between ranges, so no pair is lost at a boundary.

A repetitive stretch of text has the same few suffixes over and over.  They are found where the
text is read, and each is sent on once, with all the bytes that its copies there cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickwright.llm.hashing import grouped, mix, prefix_hashes, slice_hashes
from tickwright.llm.storage import stored

#: Bytes of an anchor.
ANCHOR = 100
#: Suffixes of a text that are handled at once, and bits that hold a place among them.
_BLOCK, _PLACE = 1 << 18, 20
#: Bytes of suffixes that are sorted at once; all suffixes of one anchor are sorted together.
SORT_BYTES = 1 << 22


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _strips(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Anchor, first start, number of strings and copies of the different strips of a text.

    A strip is the consecutive strings that share an anchor place.  Equal strips of one block are
    given once; ``copies`` then has the [first, end) ranges that they cover, and is null otherwise.
    """
    block = min(ANCHOR, length)
    for first in range(0, len(text) - length + 1, _BLOCK):
        part = np.frombuffer(text, np.uint8)[first:first + _BLOCK + length - 1]
        at = np.arange(len(part) - block + 1)
        prefix = prefix_hashes(part)
        hashes = slice_hashes(prefix, at, at + block)
        marked = (hashes >> np.uint64(_PLACE) << np.uint64(_PLACE)) | at.astype(np.uint64)
        smallest = _window_minimum(marked, length - block + 1)
        begins = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
        strings = np.diff(np.append(begins, len(smallest)))
        chosen, copies = _different(slice_hashes(prefix, begins, begins + strings + length - 1),
                                    first + begins, first + begins + strings + length - 1)
        yield (smallest[begins[chosen]] >> np.uint64(_PLACE), first + begins[chosen], strings[chosen], copies)


def _different(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The first of every set of equal strips, and the joined ranges of each set of several."""
    order = np.argsort(hashes, kind="stable")
    hashes, starts, ends = hashes[order], starts[order], ends[order]
    new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    several = np.diff(np.append(np.flatnonzero(new), len(new))) > 1
    opens = np.flatnonzero(new | np.concatenate(([True], starts[1:] > ends[:-1])))
    closes = np.append(opens[1:], len(new)) - 1
    owner = np.cumsum(new)[opens] - 1
    kept = several[owner]
    ranges = pa.StructArray.from_arrays([pa.array(starts[opens[kept]]), pa.array(ends[closes[kept]])], ["first", "end"])
    offsets = np.append(0, np.cumsum(np.bincount(owner[kept], minlength=len(several))))
    return order[new], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ranges, mask=pa.array(~several))


def _repeated_in(strips: list[bytes], anchors: np.ndarray, often: np.ndarray, length: int) -> list:
    """For every strip, the [start, end) ranges of its bytes that repeated strings cover."""
    hashes = []
    for group in grouped(strips):
        sizes = np.array([len(s) for s in group])
        counts = sizes - length + 1
        begins = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
        at = begins + np.arange(counts.sum())
        hashes.append(slice_hashes(prefix_hashes(np.frombuffer(b"".join(group), np.uint8)), at, at + length))
    counts = np.array([len(s) - length + 1 for s in strips])
    keys = np.concatenate(hashes) ^ mix(np.repeat(anchors, counts))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.repeat(often > 1, counts)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    strip = np.repeat(np.arange(len(strips)), counts)
    change = np.concatenate(([True], (repeated[1:] != repeated[:-1]) | (strip[1:] != strip[:-1]), [True]))
    edges = np.flatnonzero(change)
    base = np.cumsum(counts) - counts
    ranges: list = [[] for _ in strips]
    for a, b in zip(edges[:-1], edges[1:]):
        if repeated[a]:
            ranges[strip[a]].append((int(a - base[strip[a]]), int(b - base[strip[a]]) + length - 1))
    return ranges


def _compare(rows: list, length: int) -> pa.RecordBatch:
    """``text_key``, ``first`` and ``end`` of the repeated ranges of whole anchor groups."""
    unique: dict = {}
    for anchor, _, _, copies, strip in rows:
        unique[anchor, strip] = unique.get((anchor, strip), 0) + (2 if copies else 1)
    keys = list(unique)
    ranges = dict(zip(keys, _repeated_in([s for _, s in keys], np.array([a for a, _ in keys], np.uint64),
                                         np.array(list(unique.values())), length)))
    found = [(key, a, b) for anchor, key, start, copies, strip in rows
             for a, b in ([(c["first"], c["end"]) for c in copies] if copies else
                          [(start + a, start + b) for a, b in ranges[anchor, strip]])]
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                      ["text_key", "first", "end"])


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``text_key`` and ``ranges``: where strings of ``length`` bytes that occur again lie.

    ``texts`` has ``text_key``, equal for equal texts only, and ``text`` as binary.  Texts without
    such a string are left out.
    """
    def anchor(batches):
        seen = set()
        for batch in batches:
            found = []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
                if key not in seen and len(text) >= length:
                    seen.add(key)
                    found += [(a, np.full(len(a), key), s, n, c) for a, s, n, c in _strips(text, length)]
            if found:
                *columns, copies = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(c).astype(np.int64)) for c in columns), pa.concat_arrays(copies)],
                    ["anchor", "text_key", "start", "strings", "copies"])

    ranges_type = "array<struct<first:long,end:long>>"
    place = F.xxhash64("text_key", "start")
    by_anchor = Window.partitionBy("anchor")
    shared = (texts.mapInArrow(anchor, f"anchor long, text_key long, start long, strings long, copies {ranges_type}")
              .withColumns({"low": F.min(place).over(by_anchor), "high": F.max(place).over(by_anchor)})
              .where((F.col("low") != F.col("high")) | F.col("copies").isNotNull()))
    lists = shared.groupBy("text_key").agg(
        F.collect_set(F.struct("anchor", "start", "strings", "copies")).alias("strips"))

    def cut(batches):
        copies_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        seen = set()
        for batch in batches:
            for key, text, strips in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "strips"))):
                if key in seen:
                    continue
                seen.add(key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["anchor"] for s in strips]), pa.array([key] * len(strips)),
                     pa.array([s["start"] for s in strips]),
                     pa.array([s["copies"] for s in strips], copies_type),
                     pa.array([text[s["start"]:s["start"] + s["strings"] + length - 1] for s in strips],
                              pa.binary())], ["anchor", "text_key", "start", "copies", "strip"])

    suffixes = (texts.join(lists, "text_key").select("text_key", "text", "strips")
                .mapInArrow(cut, f"anchor long, text_key long, start long, copies {ranges_type}, strip binary")
                .repartitionByRange("anchor").sortWithinPartitions("anchor"))

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORT_BYTES and row[0] != held[-1][0]:
                    yield _compare(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield _compare(held, length)

    # Every string of a text that occurs twice as a whole is repeated.
    whole = (texts.select("text_key", F.octet_length("text").cast("long").alias("end"))
             .where(F.col("end") >= length).groupBy("text_key", "end").count().where("count > 1")
             .select("text_key", F.lit(0).cast("long").alias("first"), "end"))
    ranges = suffixes.mapInArrow(compare, "text_key long, first long, end long").unionByName(
        whole.select("text_key", "first", "end"))
    return ranges.groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("ranges"))


def without_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    Removes every byte that lies in a string of ``length`` bytes which also starts anywhere else in
    the corpus, the same document included.  Texts are UTF-8 bytes and null is empty.  The copies
    are all removed, none is spared.  What is kept may end within a character.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    ranges = stored(repeated_ranges(rows.select("text_key", "text"), length), "repeated-ranges")

    def remove(batches):
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                merged: list = []
                for first, end in sorted((r["first"], r["end"]) for r in found or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([first, end])
                cuts = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                removed.append(len(text) - len(kept[-1]))
                spans.append(len(merged))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(ranges, "text_key", "left").select("id", "text", "ranges")
            .mapInArrow(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_column))
