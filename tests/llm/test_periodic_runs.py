"""Periodic runs against a search of all periods.  The texts are made up for the tests."""

import hashlib
import random

from tickwright.llm import periodic_runs


def _all_runs(words, least=12):
    """Every run of a word list, found by trying each period at each place."""
    found = set()
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - start
            shorter = any(words[start:start + length - q] == words[start + q:start + length] for q in range(1, p))
            if end > start and length >= max(least, 2 * p) and not shorter:
                found.add((start, length, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts():
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "A a " * 9, "é é é é " * 6, "ab " * 9000]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 7)):
            part = rng.choices("abcdefgh", k=rng.randrange(1, 14))
            words += part * rng.choice([1, 1, 2, 3, 5]) + part[:rng.randrange(3)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[-3:]


def test_runs_of_small_alphabets():
    rng = random.Random(3)
    for _ in range(600):
        words = rng.choices(range(1, rng.choice([2, 3, 4, 6])), k=rng.randrange(30))
        got = [tuple(r) for r in periodic_runs.runs_of_words(words, 2).tolist()]
        assert got == _all_runs(words, 2)


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    rows = [(i % 250 or None, i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, row int, text string, runs string").repartition(3)
    got = {r.row: r for r in periodic_runs.periodic_runs(docs, "row").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = [(0, 9000, 1)] if text == "ab " * 9000 else _all_runs(words)
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == _collapsed(words, want)
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0


def test_digests_name_the_longest_run(spark):
    text = "a b a b a b a b a b a b x " + "c " * 12 + "d " * 12
    docs = spark.createDataFrame([(1, text), (2, "none here")], "doc_id int, text string")
    one, none = periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).orderBy("doc_id").collect()
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert one.asDict() == {
        "doc_id": 1, "n_runs": 3, "start": 0, "length": 12, "period": 2, "exponent_milli": 6000,
        "runs_sha256": sha("0,12,2\n13,12,1\n25,12,1\n"), "collapsed_sha256": sha("a b x c d")}
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert (none.runs_sha256, none.collapsed_sha256) == (sha(""), sha("none here"))
