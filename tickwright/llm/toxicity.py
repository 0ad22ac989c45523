"""Toxicity of texts from many weak voters.

Each voter looks for the words or phrases of one lexicon.  A generative label model estimates,
from how often which voters agree over all documents, how often each one fires on toxic and on
harmless texts, and how strongly voters repeat each other.  Its posterior labels then train a
linear classifier over all words, which also scores texts that no lexicon knows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwright.llm.hashing import PUNCTUATION, grouped, hashed_runs, hashed_words
from tickwright.llm.samples import sampled_rows
from tickwright.llm.storage import stored
from tickwright.llm.text_features import WORD_SLOTS, distinct_words, word_scores

#: Most labelled and most unlabelled texts that are taken to fit.
FIT_TEXTS = 12_000
#: Lexicons learned from labelled texts.
LEARNED_LEXICONS = 8

#: Words and two-word phrases by the kind of abuse they point to.
LEXICONS = {
    "insult": ("idiot idiots moron morons imbecile cretin dimwit halfwit fool fools dumbass "
               "idiota idiote trottel dummkopf vollidiot imbécile"),
    "belittling": "stupid dumb pathetic worthless useless brainless clown clowns loser losers",
    "disgust": "scum trash garbage vermin filth filthy disgusting disgust subhuman parasite parasites",
    "profanity": "bastard bastards bitch crap damn asshole fuck fucking shit scheisse merde mierda puta",
}
PHRASES = {
    "threat": ("kill you|hurt you|kill yourself|beat you|hunt you|deserve to die|shut up|drop dead"),
    "address": "you idiot|you moron|you scum|you loser|you clown|hate you|you disgust|go away",
}


def _hashes(words: list[str]) -> np.ndarray:
    return hashed_words([" ".join(words).encode()], PUNCTUATION)[0]


@dataclass(frozen=True)
class Voters:
    """Sorted word hashes, pair hashes and word slots with the voter that each one belongs to."""

    words: np.ndarray
    word_voter: np.ndarray
    pairs: np.ndarray
    pair_voter: np.ndarray
    slot_voter: np.ndarray
    count: int

    def votes(self, texts: list[bytes]) -> np.ndarray:
        """For each text, a number whose bit ``i`` says whether voter ``i`` fired."""
        hashes, bounds = hashed_words(texts, PUNCTUATION)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        fired = np.zeros((len(texts), self.count), bool)
        for keys, voter, seen in ((self.words, self.word_voter, hashes),
                                  (self.pairs, self.pair_voter, hashed_runs(hashes, 2))):
            at = np.minimum(np.searchsorted(keys, seen), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == seen)
            fired[text[hit], voter[at[hit]]] = True
        slots, bounds = distinct_words(texts)
        voter, text = self.slot_voter[slots], np.repeat(np.arange(len(texts)), np.diff(bounds))
        hit = np.flatnonzero(voter >= 0)
        fired[text[hit], voter[hit]] = True
        return fired @ (1 << np.arange(self.count))


def build_voters(learned: list[np.ndarray]) -> Voters:
    """Voters of the built-in lexicons and phrases, then one for each learned list of slots."""
    words, pairs = [], []
    for voter, text in enumerate(LEXICONS.values()):
        words += [(h, voter) for h in _hashes(text.split())]
    for voter, text in enumerate(PHRASES.values(), len(LEXICONS)):
        pairs += [(hashed_runs(_hashes(p.split()[:2]), 2)[0], voter) for p in text.split("|")]
    slot_voter = np.full(WORD_SLOTS, -1, np.int8)
    first = len(LEXICONS) + len(PHRASES)
    for voter, slots in enumerate(learned, first):
        slot_voter[slots] = voter
    tables = [x for pair in (words, pairs) for x in map(np.array, zip(*sorted(pair)))]
    return Voters(*tables, slot_voter, first + len(learned))


def learn_lexicons(slots: np.ndarray, bounds: np.ndarray, labelled: pa.Table) -> list[np.ndarray]:
    """Word slots that mark the texts labelled ``toxic``, dealt to several lexicons.

    Takes the word that occurs in the most toxic texts not yet explained and in hardly any
    harmless one, again and again, so that words which merely stand beside such words stay out.
    """
    toxic = np.asarray(labelled["toxic"].to_numpy()).astype(bool)
    text = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(bounds))
    known, harmless = (np.bincount(slots[of[text]], minlength=WORD_SLOTS) for of in (toxic, ~toxic))
    open_texts, chosen = toxic.copy(), []
    while len(chosen) < 40 * LEARNED_LEXICONS:
        counts = np.bincount(slots[open_texts[text]], minlength=WORD_SLOTS)
        counts[known < 19 * harmless] = 0
        best = int(counts.argmax())
        if counts[best] < 3:
            break
        chosen.append(best)
        open_texts[text[slots == best]] = False
    lexicons = [np.array(chosen[i::LEARNED_LEXICONS], np.int64) for i in range(LEARNED_LEXICONS)]
    return [x for x in lexicons if len(x)]


@dataclass(frozen=True)
class LabelModel:
    """How often each voter fires on either class, how much it counts, the share of toxic texts,
    and that share among the texts on which no voter fires."""

    fires: np.ndarray
    weight: np.ndarray
    prior: float
    silent: float

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic; known labels stay.

        A voter that does not fire abstains: abuse comes in kinds, and one lexicon is enough.
        """
        fired = (votes[:, None] >> np.arange(len(self.weight))) & 1
        raw = (np.log(self.prior / (1 - self.prior))
               + fired @ (self.weight * np.log(self.fires[1] / self.fires[0])))
        voted = np.where(votes > 0, 1 / (1 + np.exp(-np.clip(raw, -30, 30))), self.silent)
        return np.where(np.isnan(labels), voted, labels)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, voters: int,
                    rounds: int = 50) -> LabelModel:
    """Expectation maximisation over vote patterns and the number of documents with each.

    ``labels`` holds 1 or 0 for patterns of labelled documents, which keep their class, else NaN.
    The others start as toxic if any voter fires.  After each round the correlation that
    voters keep within a class is estimated; a voter counts for less by the variance that it
    shares with others.
    """
    fired = ((votes[:, None] >> np.arange(voters)) & 1).astype(float)
    toxic = np.where(np.isnan(labels), np.where(votes > 0, 0.9, 0.01), labels)
    for _ in range(rounds):
        shares = np.stack([counts * (1 - toxic), counts * toxic])
        totals = shares.sum(axis=1, keepdims=True)
        fires = np.clip((shares @ fired + [[0.01], [1]]) / (totals + 2), 1e-6, 1 - 1e-6)
        fires[1] = np.maximum(fires[1], fires[0])  # a voter never speaks for a harmless text
        within = sum((fired - mean).T @ ((fired - mean) * part[:, None])
                     for part, mean in zip(shares, fires))
        spread = np.sqrt(np.diag(within)) + 1e-9
        together = np.clip(within / np.outer(spread, spread), 0, 1) ** 2
        np.fill_diagonal(together, 1)
        model = LabelModel(fires, 1 / together.sum(axis=1),
                           float(np.clip(totals[1, 0] / max(totals.sum(), 1), 1e-4, 0.5)),
                           float(np.clip(np.average(toxic, weights=counts * (votes == 0) + 1e-9),
                                         1e-4, 0.2)))
        previous, toxic = toxic, model.posterior(votes, labels)
        if np.abs(previous - toxic).max() < 1e-4:
            break
    return model


def fit_words(slots: np.ndarray, bounds: np.ndarray, labels: np.ndarray, stands_for: np.ndarray,
              steps: int = 120) -> np.ndarray:
    """Weights of a logistic regression on distinct words; the last one is the constant.

    ``labels`` are probabilities, and each text counts as the number of texts that it ``stands_for``.
    Words in fewer than three texts get no weight.
    """
    shares = stands_for / max(stands_for.sum(), 1)
    common = np.bincount(slots, minlength=WORD_SLOTS) > 2
    text = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(bounds))[common[slots]].astype(np.int64)
    used = np.flatnonzero(common)
    place = (np.cumsum(common) - 1)[slots[common[slots]]]
    weights, first, second = (np.zeros(len(used) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        raw = np.bincount(text, weights[place], len(labels)) + weights[-1]
        slope = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) * shares
        gradient = np.append(np.bincount(place, slope[text], len(used)), slope.sum())
        gradient[:-1] += 1e-4 * weights[:-1]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-5)
    out = np.zeros(WORD_SLOTS + 1, np.float32)
    out[used], out[-1] = weights[:-1], weights[-1]
    return out


def _words_of(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Distinct word slots and bounds of the texts of a small table, and the table without them."""
    others = [c for c in rows.columns if c != "text"]

    def pick(batches):
        for batch in batches:
            parts = [distinct_words(g) for g in grouped(batch.column("text").to_pylist())]
            lists = [s[a:b] for s, at in parts for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(lists, pa.list_(pa.int32()))],
                [*others, "slots"])

    schema = rows.select(*others, F.lit(None).cast("array<int>").alias("slots")).schema
    found = rows.mapInArrow(pick, schema).toArrow()
    lists = found["slots"].combine_chunks()
    sizes = np.asarray(lists.value_lengths().to_numpy(zero_copy_only=False), np.int64)
    return (np.asarray(lists.flatten()).astype(np.int32), np.concatenate(([0], np.cumsum(sizes))),
            found.drop_columns(["slots"]))


def _texts_of(rows: DataFrame, picked: DataFrame, key: str) -> DataFrame:
    """The rows of ``picked``, a table of bounded size, with one text for each."""
    return rows.join(F.broadcast(picked), key).groupBy(*picked.columns).agg(F.min("text").alias("text"))


def train_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", limit: int = FIT_TEXTS) -> np.ndarray:
    """Word weights of the toxicity classifier.

    ``labels`` has the id column and a boolean ``toxic``, one row per document whose label may be
    learned from.  Lexicons are learned from at most ``limit`` labelled texts.  The label model
    counts the votes on all documents.  The classifier learns from its posterior labels on at most
    ``limit`` texts: half with votes and half without, if there are enough of both, each weighed by
    how many documents it stands for.

    Rows with null ids are never labelled; rows with the same id share its label.
    """
    rows = documents.select(F.col(id_column).alias("id"),
                            F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    known = labels.select(F.col(id_column).alias("id"), "toxic").where("toxic is not null")
    examples = sampled_rows(known.join(rows.select("id"), "id", "left_semi"), "id", limit)
    learned = learn_lexicons(*_words_of(_texts_of(rows, examples, "id").select("toxic", "text")))
    voters = documents.sparkSession.sparkContext.broadcast(build_voters(learned))

    def vote(batches):
        for batch in batches:
            groups = grouped(batch.column("text").to_pylist())
            votes = np.concatenate([np.zeros(0, np.int64), *(voters.value.votes(g) for g in groups)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes), *(batch.column(c) for c in batch.schema.names[1:])],
                ["votes", *batch.schema.names[1:]])

    kind = rows.schema["id"].dataType.simpleString()
    voted = stored(rows.select("text", "id", "key").mapInArrow(vote, f"votes long, id {kind}, key long"),
                   "toxicity-votes")
    patterns = (voted.join(known, "id", "left")
                .groupBy("votes", F.col("toxic").cast("double").alias("label"))
                .agg(F.count(F.lit(1)).alias("documents"))).toArrow()
    if not patterns.num_rows:
        return np.zeros(WORD_SLOTS + 1)
    pattern, documents_of = patterns["votes"].to_numpy(), patterns["documents"].to_numpy()
    model = fit_label_model(pattern, documents_of, patterns["label"].to_numpy().astype(float),
                            voters.value.count)

    # Half of the sample for each kind; what one kind cannot fill goes to the other.
    fired, silent = (int(documents_of[part].sum()) for part in (pattern > 0, pattern == 0))
    picked = [sampled_rows(voted.where(which).select("key"), "key", max(limit // 2, limit - others))
              for which, others in (("votes > 0", silent), ("votes = 0", fired))]
    sample = _texts_of(rows, picked[0].union(picked[1]).distinct(), "key")
    slots, bounds, found = _words_of(sample.select("text", F.col("text").alias("copy"))
                                     .mapInArrow(vote, "votes long, copy binary")
                                     .withColumnRenamed("copy", "text"))
    votes = found["votes"].to_numpy()
    stands_for = np.where(votes > 0, fired / max((votes > 0).sum(), 1), silent / max((votes == 0).sum(), 1))
    return fit_words(slots, bounds, model.posterior(votes, np.full(len(votes), np.nan)), stands_for)


def score_toxicity(documents: DataFrame, weights: np.ndarray, text_column: str = "text",
                   name: str = "toxicity") -> DataFrame:
    """The documents with a score from 0 to 1, higher for toxic whole texts; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        values = (t.encode() if isinstance(t, str) else None for t in texts)
        raw = [word_scores(g, shared.value[:-1]) + shared.value[-1] for g in grouped(values)]
        raw = np.concatenate(raw) if raw else np.zeros(0)
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return documents.withColumn(name, score(F.col(text_column)))
