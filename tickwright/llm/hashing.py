"""Vectorised word hashing for functions that run inside Spark tasks.

Texts are handled as UTF-8 bytes.  Many texts are joined and hashed together with numpy, so
the cost of a document does not depend on Python loops over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII byte that is neither a letter nor a digit; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes of text that are hashed together.
GROUP_BYTES = 1 << 18

_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32,
                  np.arange(256)).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_UP = _DOWN = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    global _UP, _DOWN
    if len(_UP) < n:
        size = max(n, GROUP_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _UP, _DOWN = tables
    return _UP[:n], _DOWN[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes of a byte array, one more than it has bytes."""
    up, _ = _powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=out[1:])
    return out


def slice_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``; equal bytes get equal hashes anywhere."""
    _, down = _powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def grouped(texts: Iterable[bytes | None], limit: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``limit`` bytes; null becomes empty."""
    group, size = [], 0
    for text in texts:
        text = text or b""
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def word_spans(texts: list[bytes], separators: np.ndarray = WHITESPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Running hashes of the joined texts, A-Z in lower case, with the starts and ends of all
    words in them, and each text's bounds among the words."""
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    inside = np.zeros(len(data) + 1, bool)  # starts outside, and every text ends outside
    inside[1:] = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return prefix_hashes(data), starts, ends, np.searchsorted(starts, begins)


def hashed_words(texts: list[bytes], separators: np.ndarray = WHITESPACE
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts and each text's bounds in them.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    prefix, starts, ends, bounds = word_spans(texts, separators)
    return slice_hashes(prefix, starts, ends), bounds


def hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` words, by the position of its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def shingle_set(words: np.ndarray, runs: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct shingles of one text, given its words and the runs that start in it.

    A text with fewer words than ``length`` has its whole word sequence as its only shingle.
    """
    if len(words) >= length:
        ordered = np.sort(runs[:len(words) - length + 1])
        return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
    return mix(hashed_runs(words, len(words)) + np.uint64(len(words))) if len(words) else words
