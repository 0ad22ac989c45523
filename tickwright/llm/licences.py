"""Licence notices in texts, found by their rarest words.

The words of all notices form a positional index.  How many documents hold each of these words is
counted over the whole corpus.  A mandatory phrase is then looked up by the one of its words that the
fewest documents hold: where that word stands, the other words must stand at their relative
positions.  Of a longer notice, all mandatory phrases must lie near the places that the first one
implies, and so must most of its rarest words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwright.llm.hashing import PUNCTUATION, grouped, hashed_words
from tickwright.llm.licence_notices import NAMES, PASSAGES, SHORT_FORMS, Notice

#: Words by which a part of a longer notice may be off the place that its first phrase implies.
SLACK = 12
#: So many of the rarest words of a longer notice are looked for, and so large a share must be found.
RARE_WORDS = 16
LEAST_SHARE = 0.6


def _position(words: np.ndarray, phrase: np.ndarray) -> int:
    """Where a phrase stands in a notice."""
    for at in range(len(words) - len(phrase) + 1):
        if (words[at:at + len(phrase)] == phrase).all():
            return at
    raise ValueError("a mandatory phrase does not stand in its notice")


class NoticeIndex:
    """Words of the notices by number, and each notice and phrase as such numbers.

    Words are runs of ASCII letters, digits and characters of other scripts, A-Z in lower case, as
    64-bit hashes.
    """

    def __init__(self, notices: Sequence[Notice]):
        texts = [text for n in notices for text in (n.text, *(n.phrases or (n.text,)))]
        hashes, bounds = hashed_words([text.encode() for text in texts], PUNCTUATION)
        self.words, numbers = np.unique(hashes, return_inverse=True)
        parts = iter([numbers[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
        self.notices = [(next(parts), [next(parts) for _ in n.phrases or (n.text,)]) for n in notices]
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.words & np.uint64(0xFFFF)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every word, -1 for words that no notice has."""
        out = np.full(len(hashes), -1, np.int32)
        at = np.flatnonzero(self._maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        known = self.words[place] == hashes[at]
        out[at[known]] = place[known]
        return out


def _document_counts(texts: DataFrame, index: NoticeIndex) -> np.ndarray:
    """How many rows hold each word of the index."""
    def count(batches):
        total = np.zeros(len(index.words), np.int64)
        for batch in batches:
            for group in grouped(batch.column("text").to_pylist()):
                hashes, bounds = hashed_words(group, PUNCTUATION)
                number = index.numbers(hashes)
                at = np.flatnonzero(number >= 0)
                held = np.zeros((len(group), len(total)), bool)
                held[np.searchsorted(bounds, at, "right") - 1, number[at]] = True
                total += held.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "documents"])

    # One row per word of the notices, whatever the size of the corpus.
    counts = texts.mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents")).collect()
    out = np.zeros(len(index.words), np.int64)
    for word, documents in counts:
        out[word] = documents
    return out


def _near(places: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Whether a place lies within the slack of each expected one; places are in order."""
    after = np.searchsorted(places, expected - SLACK)
    return np.append(places, np.iinfo(np.int64).max)[after] <= expected + SLACK


def _search(number: np.ndarray, text: np.ndarray, index: NoticeIndex, documents: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, notice, first word and score of all places, given the notice word and text of all words."""
    # Texts are set apart, so that what is near in one does not count for the next.
    apart = text * (max(len(words) for words, _ in index.notices) + 2 * SLACK + 1)

    def places(phrase):
        rarest = int(np.argmin(documents[phrase]))
        first = np.flatnonzero(number == phrase[rarest]) - rarest
        first = first[(first >= 0) & (first + len(phrase) <= len(number))]
        first = first[text[first] == text[first + len(phrase) - 1]]
        for i, word in enumerate(phrase):
            first = first[number[first + i] == word]
        return first

    found = []
    for n, (words, phrases) in enumerate(index.notices):
        at = places(phrases[0])
        first, score = at, np.ones(len(at))
        if len(at) and len(phrases[0]) < len(words):
            start = at + apart[at] - _position(words, phrases[0])
            fits = np.ones(len(at), bool)
            for phrase in phrases[1:]:
                others = places(phrase)
                fits &= _near(others + apart[others], start + _position(words, phrase))
            shares = []
            for i in np.argsort(documents[words], kind="stable")[:RARE_WORDS]:
                others = np.flatnonzero(number == words[i])
                shares.append(_near(others + apart[others], start + i))
            score = np.mean(shares, axis=0)
            # A notice whose first words are cut off starts with its text.
            first = np.maximum(start - apart[at], np.searchsorted(text, text[at]))
            fits &= score >= LEAST_SHARE
            at, first, score = at[fits], first[fits], score[fits]
        found.append((text[at], np.full(len(at), n), first, score))
    owner, notice, first, score = map(np.concatenate, zip(*found))
    order = np.lexsort((first, notice, owner))
    return owner[order], notice[order], first[order], score[order]


def find_licences(documents: DataFrame, notices: Sequence[Notice] = NAMES + SHORT_FORMS + PASSAGES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``notices``, all places of the given notices.

    Each place has the ``notice`` (its number in ``notices``), ``label``, ``first_word`` (from 0) and
    ``score``: the share of the notice's rarest words that were found, 1 for short notices, which
    are matched whole.  Places are in order of the notices, then of the text.  Null and empty texts
    have no words.  Rows are judged one by one, so repeated rows, null ids and other columns have
    no effect.
    """
    index = NoticeIndex(notices)
    labels = np.array([n.label for n in notices], object)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    counts = _document_counts(rows.select("text"), index)

    def search(batches):
        for batch in batches:
            ids, row = batch.column("id"), 0
            for texts in grouped(batch.column("text").to_pylist()):
                hashes, bounds = hashed_words(texts, PUNCTUATION)
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                owner, notice, first, score = _search(index.numbers(hashes), text, index, counts)
                places = pa.StructArray.from_arrays(
                    [pa.array(notice, pa.int32()), pa.array(labels[notice], pa.string()),
                     pa.array(first - bounds[owner], pa.int64()), pa.array(score, pa.float64())],
                    ["notice", "label", "first_word", "score"])
                lists = pa.ListArray.from_arrays(
                    np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), places)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(texts)), pa.array(np.diff(bounds).astype(np.int64)), lists],
                    ["id", "n_words", "notices"])
                row += len(texts)

    kind = rows.schema["id"].dataType.simpleString()
    place = "struct<notice: int, label: string, first_word: long, score: double>"
    return (rows.mapInArrow(search, f"id {kind}, n_words long, notices array<{place}>")
            .withColumnRenamed("id", id_column))


def licence_report(found: DataFrame, base: Sequence[int]) -> DataFrame:
    """A fixed-size summary of each row of `find_licences`, in place of its list.

    ``base`` holds the numbers of the notices to count: ``n_base`` places in all, the first words of
    the first and last of them (null without any) and their labels.  ``labels`` has the labels of all
    notices; both are sorted and joined by commas.  ``score`` is the best of all places, 0 without any.
    """
    own = F.filter("notices", lambda place: place["notice"].isin(*base))

    def joined(places):
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.select(
        *[c for c in found.columns if c != "notices"], F.size(own).cast("long").alias("n_base"),
        F.array_min(own["first_word"]).alias("first_word"), F.array_max(own["first_word"]).alias("last_word"),
        joined(own).alias("base_labels"), joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"))
