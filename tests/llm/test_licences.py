"""Licence notices against a plain search for phrases.  The texts are made up for the tests."""

import random
import re

from tickwright.llm import licences
from tickwright.llm.licence_notices import NAMES, PASSAGES, SHORT_FORMS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _report(text):
    """Word count, places of the three names, their labels and those of all short notices."""
    words = _words(text)
    base, labels = [], set()
    for notice in NAMES + SHORT_FORMS:
        phrase = _words(notice.text)
        at = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        if at:
            labels.add(notice.label)
        if notice in NAMES:
            base += [(i, notice.label) for i in at]
    first = [i for i, _ in base]
    return (len(words), len(base), min(first, default=None), max(first, default=None),
            ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)))


def _texts():
    rng = random.Random(9)
    odd = [None, "", " ., ", "MIT", "MIT-License", "mit\nlicense" * 2, "the MIT", "License MIT License License",
           "émit license", "mit licenseé", "MIT License", "MİT License", "mit license " * 5000]
    pieces = ["MIT", "License", "Apache", "GNU General", "Public License", "version 3", "CC BY-NC 4.0", "rights",
              "All rights reserved.", "über", "the", "of", "free"]
    return odd + [rng.choice([" ", "\n", ", "]).join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(400)]


def test_phrases_match_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "row int, text string, notices string").repartition(3)
    found = licences.licence_report(licences.find_licences(docs, id_column="row"), range(len(NAMES)))
    got = {r.row: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], _report(text)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == want
        assert r.score == (1.0 if want[-1] else 0.0)
    assert licences.find_licences(docs.where("false"), id_column="row").count() == 0


def test_passages_are_found_with_small_changes(spark):
    rng = random.Random(10)
    rows = []
    for n, notice in enumerate(PASSAGES):
        before, after = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(2))
        first, second = ("(?i)" + r"\W+".join(_words(phrase)) for phrase in notice.phrases)
        changed = re.sub(first, r"\g<0> made up", notice.text)
        broken = re.sub(second, "something else", notice.text)
        rows += [(f"{n} whole", f"{before} {notice.text.upper()} {after}"),
                 (f"{n} changed", f"{before} {changed} {after}"), (f"{n} start", notice.text),
                 (f"{n} broken", f"{before} {broken} {after}"),
                 (f"{n} phrase", f"{notice.phrases[0]} {before}"), (f"{n} apart", f"{before} {notice.phrases[1]}")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").coalesce(1)
    got = {r.doc_id: r.notices for r in licences.find_licences(docs, PASSAGES).collect()}
    for key, places in got.items():
        n, kind = key.split()
        first = {"whole": 60, "start": 0}.get(kind)
        if kind in ("whole", "start", "changed"):
            assert [p.notice for p in places] == [int(n)], key
            assert places[0].score > 0.9 and first in (None, places[0].first_word)
        else:
            assert not places, key
