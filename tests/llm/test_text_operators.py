"""Text operators against brute force on small rows, odd rows included.

All texts here are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickwright.llm import decontamination, language, repeats, similar_texts, toxicity
from tickwright.llm.samples import sampled_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "one two", "Éa é", "a b c d e", "A b C d e", "a b c d e", "x " * 3000]


def _words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"n{rng.random()}"
    return words


def _documents(spark, texts):
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size double").repartition(3)


def _similar_groups(texts):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_texts_find_every_link(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for size in (6, 9, 14, 30, 80, 300):
        base = _words(rng, size)
        texts += [" ".join(_edited(rng, base, e)) for e in (0, 0, 0, 1, 1, 2, 3)]
        texts += [" ".join(base + _words(rng, size // 6)), " ".join(base[size // 6:])]
    got = similar_texts.similar_texts(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _similar_groups(texts)


def test_similar_sets_share_a_signature():
    import numpy as np
    rng = np.random.default_rng(2)
    for size in (4, 5, 7, 10, 16, 24, 60, 200):
        for _ in range(40):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            drop = int(rng.integers(0, size // 5 + 1))
            b = np.unique(np.concatenate((rng.permutation(a)[drop:], rng.integers(
                0, 1 << 63, max(0, (size - drop) * 100 // 80 - size), dtype=np.uint64))))
            if 100 * (size - drop) >= 80 * (len(b) + drop):
                marks = [similar_texts.signatures(x, 80, x % np.uint64(9) == 0) for x in (a, b)]
                assert len(a) == len(b) == size - drop and not drop or np.isin(*marks).any()


def test_similar_texts_of_an_empty_table(spark):
    assert similar_texts.similar_texts(_documents(spark, ["a"]).where("false")).count() == 0


@pytest.mark.parametrize("length", [40, 150])
def test_repeats_match_a_scan_of_all_positions(spark, length):
    rng = random.Random(7)
    passage = " ".join(_words(rng, 60))
    texts = ODD + [" ".join(_words(rng, 50)) + passage + " ".join(_words(rng, 20)) for _ in range(4)]
    texts += [passage[20:150], "abc" * 200, " ".join(_words(rng, 90)), texts[-1]]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for s in range(len(text) - length + 1):
            seen[text[s:s + length]] = seen.get(text[s:s + length], 0) + 1
    want = {}
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if seen[text[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[i] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), kept)
    got = repeats.without_repeats(_documents(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repetitive_text_is_sent_on_once():
    import numpy as np
    line = " ".join(_words(random.Random(3), 12)) + "\n"
    for text, most in ((b"-" * 600_000, 10), ((line * 900).encode(), 300)):
        strips = [(int(s), int(n), c) for _, starts, strings, copies in repeats._strips(text, 400)
                  for s, n, c in zip(starts, strings, copies.to_pylist())]
        assert len(strips) <= most
        covered = np.zeros(len(text), bool)
        for start, strings, copies in strips:
            for r in copies or [{"first": start, "end": start + strings + 399}]:
                covered[r["first"]:r["end"]] = True
        assert covered.all()


def test_repeats_of_a_long_run_of_one_byte(spark):
    # The second text holds 400 bytes of the run, the third one too few.
    texts = ["a" + "-" * 600_000 + "b", "c" + "-" * 400 + "d", "e" + "-" * 399 + "f"]
    got = repeats.without_repeats(_documents(spark, texts), 400).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == {
        0: (600_000, 1, b"ab"), 1: (400, 1, b"cd"), 2: (0, 0, texts[2].encode())}


def test_leaks_are_found_with_replaced_words(spark):
    rng = random.Random(9)
    items = [_words(rng, n, 5000) for n in (9, 20, 40)]
    near = list(items[2])
    near[11] = near[25] = "other"
    texts = ODD + [" ".join(_words(rng, 30, 5000) + x + _words(rng, 30, 5000))
                   for x in (*items, near, items[1][:6], [])]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, "one two")],
                                      "item_id long, text string")
    got = decontamination.benchmark_leaks(_documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id - len(ODD), r.item_id, r.matched_words) for r in got) == [
        (ODD.index("one two") - len(ODD), 9, 2), (0, 0, 9), (1, 1, 20), (2, 2, 40), (3, 2, 38)]
    assert {(r.item_id == 9, r.first_word) for r in got} == {(True, 0), (False, 30)}
    assert decontamination.benchmark_leaks(_documents(spark, texts), benchmark.where("false")).count() == 0


def test_leaks_of_short_items_and_with_every_fourth_word_replaced(spark):
    rng = random.Random(10)
    items = [_words(rng, n, 5000) for n in (1, 3, 8, 9, 24)]
    every_fourth = [f"n{i}" if i % 4 == 3 else w for i, w in enumerate(items[4])]
    one_replaced = [*items[3][:3], "other", *items[3][4:]]
    found = [items[0] * 3, items[1], items[2], one_replaced, every_fourth]
    texts = [" ".join(_words(rng, 30, 4) + x + _words(rng, 30, 4)) for x in (*found, items[2][:7])]
    texts += [" ".join(items[1][:2]), items[1][2]]  # the item's words, but in two documents
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = decontamination.benchmark_leaks(_documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in got) == [
        (0, 0, 1), (1, 1, 3), (2, 2, 8), (3, 3, 8), (4, 4, 18)]


def test_every_accepted_overlap_shares_a_seed():
    import numpy as np
    rng = np.random.default_rng(4)
    accepted = 0
    for size in [*range(1, 26), 40] * 60:
        item = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        replaced = rng.random(size) < rng.choice([0.1, 0.2, 0.3])
        copy = np.where(replaced, item + np.uint64(1), item)
        if decontamination.overlap(copy, item, 0)[0] >= decontamination.words_needed(size):
            accepted += 1
            masks = decontamination.item_masks(size)
            (a, at, _), (b, _, _) = (decontamination.spaced_seeds(x, masks) for x in (item, copy))
            assert (a == b).any(), (size, replaced)
    assert accepted > 500


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    sounds = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "el", "ö"], "cc": ["ción", "ez", "lla", "os"]}
    rows = [(i, lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(40)))
            for i, (lang, s) in enumerate(list(sounds.items()) * 20)]
    odd = [(900, None, None), (901, None, "12 %"), (902, None, "")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string")
    model = language.train_languages(documents, F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    got = language.detect_language(documents, model).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in got)
    empty = language.train_languages(documents, F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.detect_language(documents, empty).collect()} == {"und"}


def test_languages_with_only_long_or_only_short_texts(spark):
    rng = random.Random(13)
    sounds = {"long": (["ka", "to", "mi", "re"], 1500), "short": (["sch", "ung", "el", "ö"], 2),
              "usual": (["ción", "ez", "lla", "os"], 40), "once": (["qua", "xi", "vw"], 1)}

    def text(lang, words):
        return " ".join("".join(rng.choices(sounds[lang][0], k=3)) for _ in range(words))

    rows = [(i, lang, text(lang, sounds[lang][1])) for i, lang in enumerate(["long", "short", "usual"] * 60)]
    rows += [(500, "once", text("once", 1))]
    asked = [(1000 + i, lang, text(lang, 40)) for i, lang in enumerate(["long", "short", "usual"] * 10)]
    documents = spark.createDataFrame(rows + asked, "doc_id long, lang string, text string")
    model = language.train_languages(documents, F.when(F.col("doc_id") < 1000, F.col("lang")))
    assert sorted(model.languages) == ["long", "once", "short", "usual"]
    got = language.detect_language(documents.where("doc_id >= 1000"), model).collect()
    assert len(got) == 30 and all(r.lang_pred == r.lang for r in got)


def test_many_languages_and_scripts_are_told_apart():
    rng = random.Random(14)
    texts = {}
    for i in range(230):
        letters = [chr(0x100 + 37 * i + k) for k in range(12)]
        texts[f"l{i}"] = " ".join("".join(rng.choices(letters, k=4)) for _ in range(60))
    model = language.fit_languages({k: v.encode() for k, v in texts.items()})
    needed = model.phrases([t[100:200].encode() for t in texts.values()])
    assert needed.argmin(axis=1).tolist() == list(range(230))


def test_toxicity_learns_words_outside_the_lexicons(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = _words(rng, 30)
        if toxic := i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["grumblefex", "snarkwit", "idiot"])
        rows.append((i, " ".join(words), toxic))
    documents = spark.createDataFrame(rows + [(900, None, None), (901, "", None)],
                                      "doc_id long, text string, toxic boolean")
    weights = toxicity.train_toxicity(documents, documents.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(documents, weights).collect()
    right = [(r.toxicity >= 0.3) == bool(r.toxic) for r in scored]
    assert len(right) == 602 and sum(right) >= 0.97 * len(right), sum(right)


def test_toxicity_of_odd_tables(spark):
    """Null and repeated ids share no more than a sample; an empty table has no scores."""
    rows = [(None, f"plain words {i}", None) for i in range(40)]
    rows += [(7, "you idiot", True)] * 30 + [(8, "", False), (9, None, False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = documents.where("doc_id is not null").select("doc_id", "toxic").distinct()
    weights = toxicity.train_toxicity(documents, labels, limit=20)
    scored = toxicity.score_toxicity(documents, weights).collect()
    assert len(scored) == 72 and all(0 <= r.toxicity <= 1 for r in scored)
    nothing = toxicity.train_toxicity(documents.where("false"), labels.where("false"))
    assert not nothing.any()


def test_samples_stay_within_their_limit(spark):
    ids = [None] * 500 + [3] * 300 + list(range(10, 60))
    rows = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    for limit in (1, 40, 400, 840):
        assert sampled_rows(rows, "id", limit).count() == limit
    assert sampled_rows(rows, "id", 2000).count() == 850
    assert sampled_rows(rows.where("false"), "id", 10).count() == 0
