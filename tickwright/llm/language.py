"""Language of a text by cross-parsing against labelled text.

A suffix automaton of some text in each language tells the longest match at any place.  Reading a
text, the longest piece that occurs in the language's text is one phrase, then the next phrase
starts.  A text falls into few long phrases under its own language and many short ones under
others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.llm.hashing import grouped

#: Bytes of labelled text per language that its automaton is built from, and the most of one text.
FIT_BYTES, FIT_TEXT_BYTES = 24_000, 4_000
#: So many times the bytes are drawn, so that chance leaves no language short of text.
SPARE = 4
#: Texts are parsed in pieces of this many bytes; a phrase ends with its piece.
PIECE = 512
#: A phrase is named by its place in the language's text and its length; bits for the length.
LENGTH_BITS = 4
_PAD, _ENDS = 256, 1 << 30
#: ASCII letters in lower case, other ASCII as 0; bytes of other scripts stay.
_LETTERS = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)])


def _letters(text: bytes) -> np.ndarray:
    """The letters of a text, with one 0 for all that lies between two words."""
    codes = _LETTERS[np.frombuffer(text, np.uint8)]
    return codes[(codes != 0) | (np.roll(codes, 1) != 0)] if len(codes) else codes


def _automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the suffix automaton: every path from state 0 spells a part of ``data``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in data:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state, last = last, new
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        target = moves[state][symbol]
        if length[target] == length[state] + 1:
            link[new] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        length.append(length[state] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while state >= 0 and moves[state].get(symbol) == target:
            moves[state][symbol] = copy
            state = link[state]
    return moves


@dataclass(frozen=True)
class LanguageModel:
    """The automata of all languages, each over the bytes that occur in its own text.

    ``symbols[i]`` has the column of every byte in ``tables[i]``.  An entry there is where the next
    state's row begins, plus ``_ENDS`` where a phrase ends before the byte.
    """

    languages: list[str]
    symbols: list[np.ndarray]
    tables: list[np.ndarray]
    cost: np.ndarray

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases per byte of each text in each language, times the bits that name a phrase."""
        pieces, owner = [], []
        for number, text in enumerate(texts):
            codes = _letters(text)
            count = max(1, -(-len(codes) // PIECE))
            padded = np.full(count * PIECE, _PAD, np.int64)
            padded[:len(codes)] = codes
            pieces.append(padded.reshape(count, PIECE))
            owner.append(np.full(count, number))
        steps = np.ascontiguousarray(np.concatenate(pieces).T)
        owner = np.concatenate(owner)
        totals = np.empty((len(texts), len(self.languages)))
        for number, (symbols, table) in enumerate(zip(self.symbols, self.tables)):
            state = np.zeros(len(owner), np.int64)
            ended = np.ones(len(owner), np.int64)
            for codes in steps:
                state = table[state + symbols[codes]]
                ended += state >= _ENDS
                state &= _ENDS - 1
            totals[:, number] = np.bincount(owner, ended, len(texts))
        sizes = np.bincount(owner, (steps != _PAD).sum(axis=0), len(texts))
        return totals * self.cost / np.maximum(sizes, 1)[:, None]


def fit_languages(texts: dict[str, bytes]) -> LanguageModel:
    """Build the automata; ASCII letters count in lower case, all that is no letter as a space."""
    all_symbols, tables = [], []
    for text in texts.values():
        data = _letters(text)
        used = np.unique(data)
        width = len(used) + 2
        symbols = np.full(_PAD + 1, len(used))  # letters that the text lacks
        symbols[used], symbols[_PAD] = np.arange(len(used)), width - 1
        moves = _automaton(symbols[data].tolist())
        start = np.zeros(width, np.int32)
        for symbol, target in moves[0].items():
            start[symbol] = target * width
        table = np.tile(start + _ENDS, (len(moves), 1))
        for state, out in enumerate(moves):
            for symbol, target in out.items():
                table[state, symbol] = target * width
        table[:, -1] = np.arange(len(moves)) * width
        all_symbols.append(symbols)
        tables.append(table.astype(np.int32).ravel())
    cost = np.log2([max(len(t), 2) for t in texts.values()]) + LENGTH_BITS
    return LanguageModel(list(texts), all_symbols, tables, cost)


def train_languages(documents: DataFrame, language: Column, id_column: str = "doc_id",
                    text_column: str = "text") -> LanguageModel | None:
    """Fit on about ``FIT_BYTES`` of labelled text in every language, or all if there is less.

    ``language`` is null where a label may not be learned from.  Texts are chosen by a hash, and
    of one longer than ``FIT_TEXT_BYTES`` the middle is read.  None if there is no labelled text.
    The model takes a few MB per language.
    """
    text = F.col(text_column).cast("binary")
    size = F.least(F.octet_length(text), F.lit(FIT_TEXT_BYTES))
    middle = F.floor((F.octet_length(text) - size) / 2).cast("int") + 1
    rows = (documents.select(language.alias("language"), F.substring(text, middle, size).alias("piece"),
                             F.xxhash64(F.lit(5), F.col(id_column), text).alias("place"))
            .where((F.col("language").isNotNull()) & (F.octet_length("piece") > 0)))
    totals = rows.groupBy("language").agg(F.sum(F.octet_length("piece")).alias("total"))
    share = F.pmod("place", F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = (rows.join(F.broadcast(totals), "language")
              .where(share * F.col("total") < SPARE * FIT_BYTES))
    texts: dict[str, list[bytes]] = {}
    for row in sample.select("language", "piece").orderBy("language", share, "piece").toLocalIterator():
        held = texts.setdefault(row.language, [])
        if sum(map(len, held)) < FIT_BYTES:
            held.append(bytes(row.piece))
    return fit_languages({k: b" ".join(v) for k, v in texts.items()}) if texts else None


def detect_language(documents: DataFrame, model: LanguageModel | None,
                    text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    The score is the runner-up's share of the phrases that both languages need: one half for a
    tie, towards 1 for a clear case.  Text that is null or has no letter is ``und`` with score 0.
    """
    if model is None:
        return documents.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts):
        import pandas as pd
        names, scores = [], []
        for group in grouped((t.encode() for t in texts), 1 << 20):
            needed = shared.value.phrases(group)
            order = np.argsort(needed, axis=1, kind="stable")
            best = np.take_along_axis(needed, order[:, :2], axis=1)
            names += [shared.value.languages[i] for i in order[:, 0]]
            scores.append(best[:, -1] / best.sum(axis=1) if best.shape[1] > 1 else np.ones(len(best)))
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores) if scores else []})

    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    found = documents.withColumns({"_letter": has_letter,
                                   "_found": detect(F.coalesce(F.col(text_column), F.lit("")))})
    return (found.withColumns({"lang_pred": F.when(F.col("_letter"), F.col("_found.lang_pred"))
                               .otherwise("und"),
                               "score": F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0)})
            .drop("_letter", "_found"))
