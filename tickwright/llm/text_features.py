"""Numeric features of whole texts for the classifiers of this package."""

from __future__ import annotations

import numpy as np

from tickwright.llm.hashing import PUNCTUATION, hashed_words, slice_hashes, word_spans

#: Word features: a word's hash modulo this number is its place in a weight table.
WORD_SLOTS = 1 << 22
#: Number of shape measures of a text.
MEASURES = 10

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "prose mark": np.isin(_BYTES, list(b".,;:'\"-")),
    "symbol": PUNCTUATION & ~np.isin(_BYTES, list(b".,;:'\"- \t\n\x0b\x0c\r")),
    "line end": _BYTES == 10,
    "character": (_BYTES & 0xC0) != 0x80,
}


def distinct_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct words and word stems of all texts, and each text's bounds in them.

    A stem is the first four or five bytes of a word, so that inflected forms have a feature in
    common.
    """
    prefix, starts, ends, bounds = word_spans(texts, PUNCTUATION)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(32), np.diff(bounds))
    keys = np.unique(np.concatenate(
        [text | (slice_hashes(prefix, starts, to) % np.uint64(WORD_SLOTS))
         for to in (ends, np.minimum(starts + 4, ends), np.minimum(starts + 5, ends))]))
    return ((keys & np.uint64(WORD_SLOTS - 1)).astype(np.int64),
            np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)))


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def word_scores(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's distinct words."""
    slots, bounds = distinct_words(texts)
    return _totals(weights[slots], bounds)


def shape_measures(texts: list[bytes]) -> np.ndarray:
    """One row of ``MEASURES`` numbers per text; zeros for an empty text.

    Log length, shares of capitals, digits, prose marks, symbols and line ends, mean word
    length, share of distinct words, share of words that repeat the one before, and share of
    five-word runs that occur twice or more.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts], np.int64)
    ends = np.concatenate(([0], np.cumsum(size)))
    n = {name: _totals(member[data], ends) for name, member in _CLASSES.items()}
    chars = np.maximum(n["character"], 1)
    words, bounds = hashed_words(texts)
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), count)

    def distinct(hashes, owner):
        """Distinct hashes per text, by sorting them together with their text's number."""
        keys = np.sort((hashes & np.uint64((1 << 48) - 1)) | (owner.astype(np.uint64) << np.uint64(48)))
        new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
        return np.bincount((keys[new] >> np.uint64(48)).astype(np.int64), minlength=len(texts))

    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    # Runs that reach into the next text are left out.
    total = np.zeros(max(len(words) - 4, 0), np.uint64)
    for i in range(5 if len(total) else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(total)]
    inside = text[4:] == text[:-4] if len(total) else np.zeros(0, bool)
    runs, owners = total[inside] >> np.uint64(16), text[:len(total)][inside]
    n_runs = np.bincount(owners, minlength=len(texts))
    some = np.maximum(count, 1)
    return np.column_stack([
        np.log1p(n["character"]), n["upper"] / chars, n["digit"] / chars, n["prose mark"] / chars,
        n["symbol"] / chars, n["line end"] / chars, chars * (count > 0) / some,
        distinct(words, text) / some, _totals(again, bounds) / some,
        (n_runs - distinct(runs, owners)) / np.maximum(n_runs, 1)])
