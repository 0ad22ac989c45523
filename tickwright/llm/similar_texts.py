"""Groups of texts whose word n-gram sets have a high Jaccard similarity.

The join is exact and follows the PartEnum scheme.  Sets are compared within bands of similar
size.  The similarity bounds how many features (hashed word n-grams) two sets of a band may
differ in, so when the feature domain is cut into more partitions than that, at least one
partition holds the same features in both sets.  Each set is filed under the signatures of its
partitions, or of subsets of them, and only sets that share a signature are compared.

Equal sets are one set from the start.  Within a signature the sets are first compared with one
pivot.  After the groups found that way are known, only sets of different groups are still
compared, first each with its most promising partner.  Parity sketches, which never show more
differences than there are, drop most pairs before any text is read.  A group of many near copies
thus costs a number of comparisons near its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickwright.llm.filters import key_filter, may_contain
from tickwright.llm.hashing import grouped, hashed_runs, hashed_words, mix, shingle_set
from tickwright.llm.storage import stored
from tickwright.operators.graph import component_labels

#: Each size band ends at this multiple of its start.
BAND_RATIO = 1.35
#: Up to so many differing features, subsets of partitions are enumerated.
ENUMERATED = 4
#: One text of so many is searched for features that many texts share.
SAMPLED_TEXTS = 16
#: Bits of a set's parity sketch, and pairs of sketches that are compared at once.
SKETCH_BITS, SKETCH_PAIRS = 1024, 200_000
#: Divisions of the domain that are tried when too many partitions of a set are empty.
DIVISIONS = 6


def differences(smaller: int, percent: int) -> int:
    """The most features in which a set of ``smaller`` features differs from a similar, larger one."""
    return (smaller + smaller * 100 // percent) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def size_bands(percent: int) -> list[tuple[int, int, int, int]]:
    """(first size, last size, differing features allowed, partitions) of every band."""
    bands, first = [], 1
    while first < 1 << 31:
        last = max(first, int(first * BAND_RATIO))
        while first == 1 and differences(last + 1, percent) == 0:
            last += 1
        allowed = differences(last, percent)
        parts = allowed + (2 if allowed > 1 else 3)
        if allowed > ENUMERATED:
            for _ in range(20):
                empty = parts * np.exp(-first / parts)
                spare = int(np.ceil(empty + 3 * np.sqrt(empty)))
                parts = allowed + 1 + min(spare, allowed // 4 + 1)
        bands.append((first, last, allowed, parts))
        first = last + 1
    return bands


@lru_cache(maxsize=None)
def _subsets(n: int, size: int) -> np.ndarray:
    """All subsets of ``size`` out of ``n`` partitions, one 0/1 row each."""
    rows = [np.isin(np.arange(n), chosen) for chosen in combinations(range(n), size)]
    return np.array(rows, np.uint64)


def signatures(features: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """The signatures of one set of sorted distinct 64-bit features.

    Any two different sets with a similarity of ``percent`` or more share at least one, whatever
    features ``common`` marks, as long as it marks them in every set.  The first division leaves
    the common features out, since two sets differ in no more of the rest than of the whole.
    Empty partitions say nothing about a set, so they are not used unless too many are empty;
    then all features are divided anew as well, in the same way for every such set.
    """
    rare = features if common is None else features[~common]
    size, out = len(features), []
    for number, (first, last, allowed, parts) in enumerate(size_bands(percent)):
        if first > size:
            break
        if last * 100 < size * percent or not allowed:
            continue
        for division in range(DIVISIONS):
            values = rare
            if division:
                values = np.sort(mix(features + np.uint64(division * 0x9E3779B97F4A7C15 % (1 << 64))))
            elif not len(values):
                continue
            part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            begins = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1))
            sums = np.add.reduceat(values, begins)
            salt = np.uint64(((number * DIVISIONS + division) << 40) + 1)
            if allowed <= ENUMERATED:
                whole = np.zeros(parts, np.uint64)
                whole[part[begins].astype(np.int64)] = sums
                kept = _subsets(parts, parts - allowed) @ whole
                found = kept != 0
                spare = found.all()
                at = np.arange(len(kept), dtype=np.uint64)
            else:
                kept, at, found = sums, part[begins], slice(None)
                spare = parts - len(sums) < parts - allowed
            out.append(mix(kept[found] ^ mix(at[found] + salt)))
            if spare:
                break
        else:
            out.append(mix(np.arange(parts, dtype=np.uint64) + salt + np.uint64(1 << 39)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def set_key(features: np.ndarray) -> np.uint64:
    """A fingerprint of a set: among ten billion sets, about three pairs collide."""
    return mix(np.array([mix(features).sum() + np.uint64(len(features))], np.uint64))[0]


def parity_sketch(features: np.ndarray) -> bytes:
    """``SKETCH_BITS`` bits, each the parity of the number of features that fall on it.

    Two sketches differ in no more bits than their sets differ in features.
    """
    spots = np.bincount((features % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((spots & 1).astype(bool)).tobytes()


def _sets(texts: list, words: int) -> Iterator[tuple[bytes, np.ndarray]]:
    for group in grouped(texts):
        hashes, bounds = hashed_words(group)
        runs = hashed_runs(hashes, words)
        for text, a, b in zip(group, bounds[:-1], bounds[1:]):
            yield text, shingle_set(hashes[a:b], runs[a:b], words)


def _long(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _keyed_sets(documents: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``key`` (null without words) and ``sketch`` of every row."""
    rows = documents.select(F.col(id_column).alias("id"),
                            F.col(text_column).cast("binary").alias("text"))

    def measure(batches):
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for _, features in _sets(batch.column("text").to_pylist(), words):
                sizes.append(len(features))
                keys.append(int(set_key(features).view(np.int64)) if len(features) else None)
                sketches.append(parity_sketch(features))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(sketches, pa.binary())], ["id", "n_shingles", "key", "sketch"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, n_shingles long, key long, sketch binary")


def _common_features(documents: DataFrame, text_column: str, words: int) -> np.ndarray:
    """A filter of features that many texts share, such as those of boilerplate lines.

    They are found in one text of every ``SAMPLED_TEXTS``.  The choice only affects how many sets
    are compared: sets are found by their other features, or by all if those are too few.
    """
    texts = (documents.where(F.pmod(F.xxhash64(text_column), F.lit(SAMPLED_TEXTS)) == 0)
             .select(F.col(text_column).cast("binary").alias("text")).distinct())

    def count(batches):
        for batch in batches:
            for group in grouped(batch.column("text").to_pylist()):
                found = np.concatenate([s for _, s in _sets(group, words)])
                features, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([_long(features), pa.array(times, pa.int64())],
                                                 ["feature", "times"])

    counted = texts.mapInArrow(count, "feature long, times long").groupBy("feature")
    return key_filter(counted.agg(F.sum("times").alias("times")).where("times > 2"), "feature")


def _filed(documents: DataFrame, text_column: str, words: int, percent: int) -> DataFrame:
    """``signature`` and ``key`` of every set, once for each task that reads the set."""
    common = documents.sparkSession.sparkContext.broadcast(
        _common_features(documents, text_column, words))

    def file(batches):
        seen = set()
        for batch in batches:
            keys, marks = [], []
            for _, features in _sets(batch.column("text").to_pylist(), words):
                if len(features) and (key := set_key(features)) not in seen:
                    seen.add(key)
                    marks.append(signatures(features, percent,
                                            may_contain(common.value, features)))
                    keys.append(np.full(len(marks[-1]), key))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [_long(np.concatenate(marks)), _long(np.concatenate(keys))],
                    ["signature", "key"])

    return (documents.select(F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(file, "signature long, key long"))


def _texts_of(documents: DataFrame, text_column: str, words: int, keys: DataFrame) -> DataFrame:
    """``key`` and ``text`` for the given set keys; one of the texts that share a set."""
    wanted = key_filter(keys, "key")
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def pick(batches):
        seen = set()
        for batch in batches:
            keys, texts = [], []
            for text, features in _sets(batch.column("text").to_pylist(), words):
                if len(features):
                    key = set_key(features)
                    if key not in seen and may_contain(shared.value, np.array([key]))[0]:
                        seen.add(key)
                        keys.append(key)
                        texts.append(text)
            yield pa.RecordBatch.from_arrays([_long(keys), pa.array(texts, pa.binary())],
                                             ["key", "text"])

    found = (documents.select(F.col(text_column).cast("binary").alias("text"))
             .mapInArrow(pick, "key long, text binary"))
    return found.join(keys, "key", "left_semi").dropDuplicates(["key"])


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``a``, ``b`` pairs of set keys whose sets are similar enough."""
    first = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))

    def verify(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sets = [[s for _, s in _sets(part.column(c).to_pylist(), words)]
                        for c in ("text_a", "text_b")]
                keep = []
                for x, y in zip(*sets):
                    both = np.sort(np.concatenate((x, y)))
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= percent * (len(both) - common))
                kept = part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
                if kept.num_rows:
                    yield kept

    return pairs.join(first, "a").join(second, "b").mapInArrow(verify, "a long, b long")


def _promising(keys: np.ndarray, groups: np.ndarray, sizes: np.ndarray, sketches: np.ndarray,
               percent: int, every: bool) -> Iterator[np.ndarray]:
    """Pairs of keys under one signature that are in different groups and may be similar.

    Without ``every``, only the pair with the most similar sketches for each key.  The smallest key
    is the pivot, with which all others have been compared.
    """
    rest = np.flatnonzero(keys != keys.min())
    keys, groups, sizes, sketches = keys[rest], groups[rest], sizes[rest], sketches[rest]
    step = max(1, SKETCH_PAIRS // max(len(keys), 1))
    for start in range(0, len(keys), step):
        part = slice(start, start + step)
        apart = np.bitwise_count(sketches[part, None] ^ sketches[None]).sum(axis=2, dtype=np.int64)
        allowed = (sizes[part, None] + sizes[None]) * (100 - percent) // (100 + percent)
        may = (apart <= allowed) & (groups[part, None] != groups[None])
        if every:
            a, b = np.nonzero(may & (groups[part, None] < groups[None]))
        else:
            a = np.flatnonzero(may.any(axis=1))
            b = np.where(may, apart, SKETCH_BITS + 1)[a].argmin(axis=1)
        yield np.sort(np.stack([keys[part][a], keys[b]]), axis=0)


def _untested(filed: DataFrame, sketches: DataFrame, groups: DataFrame, percent: int,
              every: bool) -> DataFrame:
    """``a``, ``b`` pairs that share a signature, are not yet in one group and may be similar."""
    by_signature = Window.partitionBy("signature")
    placed = (filed.join(groups, filed["key"] == groups["node"], "left")
              .select("signature", "key", F.coalesce("component", "key").alias("group"))
              .withColumns({"low": F.min("group").over(by_signature),
                            "high": F.max("group").over(by_signature),
                            "sets": F.count("key").over(by_signature)})
              .where((F.col("low") != F.col("high")) & (F.col("sets") > 2)))
    rows = (placed.join(sketches, "key").select("signature", "key", "group", "size", "sketch")
            .repartition("signature").sortWithinPartitions("signature"))

    def choose(batches):
        def answer(parts):
            table = pa.Table.from_batches(parts).combine_chunks()
            signature, keys, groups, sizes = (table[c].to_numpy() for c in table.schema.names[:4])
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64)
            sketches = sketches.reshape(len(keys), -1)
            edges = np.flatnonzero(np.diff(signature)) + 1
            found = [pairs for a, b in zip([0, *edges], [*edges, len(keys)])
                     for pairs in _promising(keys[a:b], groups[a:b], sizes[a:b], sketches[a:b], percent, every)]
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        held: list = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows of the last signature may go on in the next batch.
            signature = batch.column("signature").to_numpy()
            cut = int(np.searchsorted(signature, signature[-1]))
            if held and signature[0] != held[-1].column("signature")[-1].as_py():
                yield answer(held)
                held = []
            if cut:
                yield answer([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield answer(held)

    return rows.mapInArrow(choose, "a long, b long").distinct()


def similar_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when the shared shingles (runs of ``words`` whitespace-separated
    words, A-Z in lower case) are at least ``percent`` of all their distinct shingles.
    ``component_id`` is the smallest id that can be reached over links.  Texts with fewer words
    have one shingle, the whole word sequence.  A null text or a text without words has none and
    is linked with nothing, so it keeps its own id.  A row with a null id takes the smallest id
    of its group, or null.  Repeated rows stay.
    """
    known = stored(_keyed_sets(documents, id_column, text_column, words), "text-sets")
    by_signature = Window.partitionBy("signature")
    filed = (_filed(documents, text_column, words, percent)
             .withColumn("pivot", F.min("key").over(by_signature))
             .withColumn("far", F.max("key").over(by_signature))
             .where(F.col("pivot") != F.col("far")).distinct())
    filed = stored(filed, "shared-signatures")
    pairs = (filed.where(F.col("key") != F.col("pivot"))
             .select(F.col("pivot").alias("a"), F.col("key").alias("b")).distinct())
    pairs = stored(pairs, "pivot-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = stored(_texts_of(documents, text_column, words, ends), "compared-texts")
    groups = component_labels(stored(_linked(pairs, texts, words, percent), "links"), "a", "b")

    sketches = (known.where("key is not null").groupBy("key")
                .agg(F.max("n_shingles").alias("size"), F.max("sketch").alias("sketch")))
    for every in (False, False, True):
        more = _untested(filed, sketches, groups, percent, every).join(pairs, ["a", "b"], "left_anti")
        more = stored(more, "sketched-pairs")
        # The groups so far stand for all earlier links.
        links = (groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                 .unionByName(_linked(more, texts, words, percent)))
        groups = component_labels(links, "a", "b")
        pairs = pairs.unionByName(more)

    labelled = (known.join(groups, known["key"] == groups["node"], "left")
                .select("id", "n_shingles", F.coalesce("component", "key").alias("group")))
    smallest = (labelled.where(F.col("group").isNotNull()).groupBy("group")
                .agg(F.min("id").alias("smallest")))
    return (labelled.join(smallest, "group", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("smallest"))
                    .alias("component_id")))
