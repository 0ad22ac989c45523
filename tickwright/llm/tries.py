"""Equal texts by radix tries, one for each range of the texts' order.

Ranges are bounded by text prefixes that are just long enough: a prefix that too many bytes of text
share is replaced by longer ones.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwright.llm.storage import stored

#: Length of the first prefixes, and the factor by which crowded ones grow.
PREFIX_BYTES = 4
PREFIX_GROWTH = 4
#: Bytes of text that one trie should hold.
TRIE_BYTES = 64 << 20


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """A compressed trie of whole texts; each holds its smallest id and the keys it came under."""

    def __init__(self):
        self._root = [b"", {}, None]

    def insert(self, text: bytes, id: int, key: int) -> None:
        node, at = self._root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
            label = child[0]
            if not text.startswith(label, at):
                cut = _shared(label, text[at:at + len(label)])
                upper = node[1][text[at]] = [label[:cut], {label[cut]: child}, None]
                child[0] = label[cut:]
                child = upper
            at += len(child[0])
            node = child
        if node[2] is None:
            node[2] = [id, []]
        node[2][0] = min(node[2][0], id)
        node[2][1].append((key, id))

    def terminals(self):
        """Smallest id and list of (key, id) of every text."""
        nodes = [self._root]
        while nodes:
            _, children, found = nodes.pop()
            if found:
                yield found
            nodes += children.values()


def _with_range(texts: DataFrame, limit: float) -> DataFrame:
    """Add ``_range``: the shortest prefix of ``text`` that at most ``limit`` bytes of texts share.

    Only prefixes above the limit are brought together, so there are at most as many of them as the
    limit fits into all texts.  A prefix of one text only stays, however often that text occurs.
    """
    length, placed = PREFIX_BYTES, texts.withColumn("_range", F.substring("text", 1, PREFIX_BYTES))
    mark = F.xxhash64("text")
    while True:
        crowded = stored(
            placed.where(F.octet_length("_range") == length).groupBy("_range")
            .agg(F.sum(F.octet_length("text")).alias("bytes"), F.min(mark).alias("low"), F.max(mark).alias("high"))
            .where((F.col("bytes") > limit) & (F.col("low") != F.col("high")))
            .select(F.col("_range").alias("_crowded")), "crowded-prefixes")
        if crowded.isEmpty():
            return placed
        length *= PREFIX_GROWTH
        longer = F.when(F.col("_crowded").isNotNull(), F.substring("text", 1, length)).otherwise(F.col("_range"))
        placed = (placed.join(F.broadcast(crowded), F.col("_range") == F.col("_crowded"), "left")
                  .withColumn("_range", longer).drop("_crowded"))


def smaller_ids(texts: DataFrame) -> DataFrame:
    """``key`` and ``smallest`` where a row's text has a smaller id in another row.

    ``texts`` has ``text`` (binary), ``id`` (long) and a unique ``key`` (long), none of them null.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TRIE_BYTES + 1)

    def compare(batches):
        trie = RadixTrie()
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("text", "id", "key"))):
                trie.insert(*row)
        found = [(key, least) for least, keys in trie.terminals() for key, id in keys if id > least]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["key", "smallest"])

    return (_with_range(texts.select("text", "id", "key"), total / ranges / 4)
            .repartitionByRange(ranges, "_range").drop("_range")
            .mapInArrow(compare, "key long, smallest long"))
