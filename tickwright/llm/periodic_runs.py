"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``p``: words ``p`` apart are equal, it
is at least twice as long as its period, and no neighbouring word continues it.  Every run holds a
Lyndon word of the length of its period, for the usual order of words or its reverse, and that word
is the longest Lyndon word at its place.  So each place gives at most two candidates, which are
extended in both directions by longest common extensions: one suffix tree of the words and one of
their reversal answer each in constant time.

Trees are built only where a run can be: a run of twelve words or more repeats every six-word window
of one of its halves within its own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwright.llm.hashing import grouped, hashed_runs, hashed_words, mix

#: Fewest words of a run.
LEAST_WORDS = 12
#: Words of the windows that point to repetition; half of the shortest run.
WINDOW = LEAST_WORDS // 2


def _suffix_tree(symbols: list[int]) -> tuple[dict[int, int], int, list[int], list[int]]:
    """Ukkonen's suffix tree of positive symbols that end with a single 0.

    Returns the child of every ``node * span + first symbol``, ``span``, and where each node's edge
    starts and ends among the symbols.  The root is node 0.
    """
    n, span = len(symbols), max(symbols) + 1
    children: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = edge = depth = waiting = 0
    for i, symbol in enumerate(symbols):
        unlinked = 0
        waiting += 1
        while waiting:
            if not depth:
                edge = i
            key = node * span + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                unlinked = node
            else:
                first = start[child]
                length = min(end[child], i + 1) - first
                if depth >= length:
                    edge += length
                    depth -= length
                    node = child
                    continue
                if symbols[first + depth] == symbol:
                    depth += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(start)
                children[key] = middle
                start += (first, i)
                end += (first + depth, n)
                link += (0, 0)
                start[child] = first + depth
                children[middle * span + symbols[first + depth]] = child
                children[middle * span + symbol] = middle + 1
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = i - waiting + 1
    return children, span, start, end


class Extensions:
    """Longest common extensions of the suffixes of a word sequence, in constant time each.

    Of the Euler tour of the suffix tree only the leaves and the shallowest node between each two
    of them are kept: that node is their lowest common ancestor, and its depth their extension.
    """

    def __init__(self, words: list[int]):
        children, span, start, end = _suffix_tree([*words, 0])
        n = len(words) + 1
        below: list[list[int]] = [[] for _ in start]
        for key in sorted(children, reverse=True):
            below[key // span].append(children[key])
        suffixes, shared, shallowest = [], [], 0
        tour = [(child, 0) for child in below[0]]
        while tour:
            node, depth = tour.pop()
            shallowest = min(shallowest, depth)
            depth += end[node] - start[node]
            if below[node]:
                tour += [(child, depth) for child in below[node]]
            else:
                suffixes.append(n - depth)
                shared.append(shallowest)
                shallowest = n
        #: Place of every suffix in the order of all, the empty one first.
        self.rank = np.empty(n, np.int64)
        self.rank[suffixes] = np.arange(n)
        self._least = [np.array(shared, np.int32)]
        while 2 << (len(self._least) - 1) <= n:
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and at ``b`` have in common; no pair may be equal."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            least = self._least[k]
            out[at] = np.minimum(least[low[at]], least[high[at] - (1 << int(k))])
        return out


def _next_lower(rank: list[int]) -> np.ndarray:
    """For every place the next one with a lower rank, -1 if there is none."""
    out, later = [-1] * len(rank), []
    for i in range(len(rank) - 1, -1, -1):
        own = rank[i]
        while later and rank[later[-1]] > own:
            later.pop()
        if later:
            out[i] = later[-1]
        later.append(i)
    return np.array(out, np.int64)


def runs_of_words(words: list[int], least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of ``least`` words or more as rows of start, length and period, in that order.

    Words are positive numbers.
    """
    n = len(words)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    ahead, back = Extensions(words), Extensions(words[::-1])
    found = []
    for rank in (ahead.rank, -ahead.rank):
        after = _next_lower(rank.tolist())[:n]
        first = np.flatnonzero(after >= 0)
        after = after[first]
        period = after - first
        before = np.zeros(len(first), np.int64)
        inner = first > 0
        before[inner] = back.between(n - first[inner], n - after[inner])
        length = period + before + ahead.between(first, after)
        run = (length >= 2 * period) & (length >= least)
        found.append(np.column_stack((first - before, length, period))[run])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(windows: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the words of one text that can lie in a run, given a hash of each window.

    Every word of a run of period p lies in a window that occurs again p words away, and p is at
    most half of the run.
    """
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    before, after = order[:-1][same], order[1:][same]
    covered = np.zeros(len(windows) + WINDOW + 1, np.int64)
    again = np.union1d(before, after)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    first, end = edges[::2], edges[1::2]
    nearest = np.full(len(first), len(windows) + WINDOW)
    np.minimum.at(nearest, np.searchsorted(first, before, "right") - 1, after - before)
    possible = (end - first >= LEAST_WORDS) & (2 * nearest <= end - first)
    return list(zip(first[possible].tolist(), end[possible].tolist()))


def _repetitive(texts: list[bytes]) -> dict[int, list[tuple[int, int]]]:
    """The texts that can hold runs, by their number, with the stretches to search."""
    words, bounds = hashed_words(texts)
    windows = hashed_runs(words, WINDOW)
    if not len(windows):
        return {}
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(windows)]
    keys = windows ^ mix(text.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return {}
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    found = {}
    for i in np.unique(text[twice[at] == keys]).tolist():
        stretches = _stretches(windows[bounds[i]:max(bounds[i + 1] - WINDOW + 1, bounds[i])])
        if stretches:
            found[i] = stretches
    return found


def text_runs(words: list[bytes], stretches: list[tuple[int, int]]) -> np.ndarray:
    """The runs within the given stretches of a text's words: start, length and period."""
    found = []
    for first, end in stretches:
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(word, len(numbers) + 1) for word in words[first:end]]
        found.append(runs_of_words(part) + np.array([first, 0, 0]))
    return np.concatenate(found)


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed``.

    ``runs`` lists the runs of twelve words or more as structs of ``start`` (a word number from 0),
    ``length`` and ``period``, by start, then period.  ``collapsed`` is the text without what the
    runs repeat: of each run the first period stays, less what another run drops; words are joined by
    one space.  Words are separated by ASCII white space and compared exactly.  Null and empty texts
    have no runs and collapse to an empty text.  Rows are judged one by one, so repeated rows, null
    ids and other columns have no effect.
    """
    def search(batches):
        for batch in batches:
            ids, row = batch.column("id"), 0
            for texts in grouped(batch.column("text").to_pylist()):
                repetitive, counts, runs, collapsed = _repetitive(texts), [], [], []
                for i, text in enumerate(texts):
                    words = text.split()
                    own = text_runs(words, repetitive[i]) if i in repetitive else ()
                    counts.append(len(own))
                    if len(own):
                        runs.append(own)
                        dropped = np.zeros(len(words) + 1, np.int64)
                        np.add.at(dropped, own[:, 0] + own[:, 2], 1)
                        np.add.at(dropped, own[:, 0] + own[:, 1], -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
                    collapsed.append(b" ".join(words))
                columns = np.concatenate(runs).T if runs else np.zeros((3, 0), np.int64)
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                               ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([ids.slice(row, len(texts)), lists,
                                                  pa.array(collapsed, pa.binary())], ["id", "runs", "collapsed"])
                row += len(texts)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        search, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_column), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """A fixed-size summary of each row of `periodic_runs`, in place of its list and text.

    Gives ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times length
    over period) of the longest run, the first one of several, null without runs; and SHA-256 digests
    of all runs (``start,length,period`` and a line feed each) and of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
        r["period"].cast("string"), F.lit("\n")))
    summary = {"n_runs": F.size("runs").cast("long"), "start": -longest["start"], "length": longest["length"],
               "period": -longest["period"]}
    return found.withColumns(summary).select(
        *[c for c in found.columns if c not in ("runs", "collapsed")], *summary,
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
