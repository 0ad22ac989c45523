"""Filter orders against a replay on single documents.  The texts are made up for the tests."""

import itertools
import random
import re

from tickwright.llm import filter_audit, tries


def _failures(rows):
    """The filters that each (id, part, text) fails, judged one by one."""
    out = []
    for id, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search("[#$%&*|]", text),
                 any((t or "") == text and i is not None and (id is None or i < id) for i, _, t in rows)]
        out.append("".join(letter for letter, failed in zip("ABCDE", tests) if failed))
    return out


def _rows():
    rng = random.Random(13)
    shared = "the same long opening of very many texts " * 20
    texts = [None, "", "", " ", "A", "é" * 120, "É É"]
    for i in range(160):
        words = [f"w{rng.randrange(rng.choice([60, 4000]))}" for _ in range(rng.choice([20, 99, 100, 140]))]
        text = " ".join(words)
        text = rng.choice([text, text, text.upper(), text + " #1", shared + text, shared])
        texts += [text] * rng.choice([1, 1, 1, 2, 6])
    rows = [(i, rng.choice(["en", "de", None]), text) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(None, "en", ""), (None, "de", "nowhere else"), (None, "de", "nowhere else"), (rows[0])]


def test_failures_of_every_document(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, lang string, text string, failed string")
    got = filter_audit.filter_failures(docs.repartition(5)).collect()
    want = [(i, part or "", failed) for (i, part, _), failed in zip(rows, _failures(rows))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert filter_audit.filter_failures(docs.where("false")).count() == 0


def test_orders_match_a_replay(spark):
    rng = random.Random(14)
    rows = [(part, "".join(f for f in "ABCDE" if rng.random() < 0.3), rng.choice([True, False, None]))
            for part in ("", "en") for _ in range(60)]
    rows.append(("fr", "", True))
    got = filter_audit.filter_interactions(
        spark.createDataFrame(rows, "part string, failed string, good boolean"), {"good": "good_lost"})
    got = {(r.part, r.filter_order, r.step): r for r in got.collect()}
    assert len(got) == 3 * 120 * 5
    total = {}
    for part in ("", "en", "fr"):
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                failing = [r for r in rows if r[0] == part and letter in r[1]]
                removed = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                r = got[part, order, step]
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) == (
                    len(left), len(removed), len(failing) - len(removed), sum(f[1] == letter for f in failing),
                    sum(bool(f[2]) for f in removed))
                total[part, letter] = total.get((part, letter), 0) + len(removed)
    assert all(r.shapley == total[part, order[step - 1]] for (part, order, step), r in got.items())


def test_trie_holds_every_text_once():
    rng = random.Random(15)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(700)]
    trie = tries.RadixTrie()
    for i, text in enumerate(texts):
        trie.insert(text, -i, i)
    got = sorted((least, sorted(key for key, _ in keys)) for least, keys in trie.terminals())
    want = {}
    for i, text in enumerate(texts):
        want.setdefault(text, []).append(i)
    assert got == sorted((-max(keys), keys) for keys in want.values())
