"""Mixing, sharding, URL rules, neighbours and quality on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tickwright.llm import jobs, mixing, neighbours, quality, sharding, url_filter


def test_sources_fill_up_to_their_limit(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 50, 0.0)],
                                    "source string, size long, weight double")
    got = {r.source: r.target for r in mixing.fill_to_weights(sources, 200.0, 2.0).collect()}
    assert got == {"a": 20.0, "b": 120.0, "c": 60.0, "d": 0.0}
    full = {r.source: r.target for r in mixing.fill_to_weights(sources, 9999.0, 2.0).collect()}
    assert full == {"a": 20.0, "b": 200.0, "c": 200.0, "d": 0.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.randrange(0, 40)) for i in range(900)]
    sized = spark.createDataFrame(rows, "id long, source string, size long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 1.0)], "source string, weight double")

    def mix(docs):
        plan = mixing.plan_mix(docs, weights, 0.9, 2.0, seed=3)
        return {r.id: r for r in mixing.with_repeats(docs, plan, "id", "source", 3).collect()}

    got = mix(sized)
    assert {i: r.repeats for i, r in got.items()} == {i: r.repeats for i, r in mix(sized.repartition(5)).items()}
    for source in ("a", "b", None):
        mine = [r for r in got.values() if r.source == source]
        assert abs(sum(r.size * r.repeats for r in mine) - mine[0].target) <= 40
        assert mine[0].source_size == sum(r.size for r in mine) and max(r.repeats for r in mine) <= 2
    assert mix(sized.where("false")) == {}


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, i, 7]), rng.choice([None, *range(50)])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, size long").repartition(6)
    got = sharding.balanced_shards(docs, [F.col("doc_id")], F.col("size"), 8).collect()
    assert len(got) == len(rows)
    by = {s: [r for r in got if r.shard == s] for s in range(8)}
    sizes = [sum(r.size or 0 for r in part) for part in by.values()]
    assert max(sizes) - min(sizes) <= 100
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by.values())
    order = [r.doc_id or -1 for s in range(8) for r in sorted(by[s], key=lambda r: r.slot)]
    assert order == sorted(order)
    assert sharding.balanced_shards(docs.where("false"), [F.col("doc_id")], F.col("size"), 8).count() == 0


def test_decisions_reach_aliases_and_allow_wins(spark):
    rules = [url_filter.Rule("block", "bad.example", "/"), url_filter.Rule("allow", "bad.example", "/ok/"),
             url_filter.Rule("allow", "good.example", "/")]
    urls = ["http://bad.example/a", "https://x.BAD.example/ok/1?q#f", "http://mirror.example/a/", None, "no url",
            "http://m.mirror.example/a#top", "http://both.example/", "http://notbad.example/", "ftp://"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    links = spark.createDataFrame([("http://mirror.example/a", "http://bad.example/a"),
                                   ("http://both.example", "http://bad.example/b"),
                                   ("http://both.example", "http://good.example/"), (None, "http://x.example")],
                                  "src string, dst string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.filter_urls(pages, links, rules).collect()}
    assert got == {
        0: ("bad.example", "/a", "bad.example/", "block"),
        1: ("x.bad.example", "/ok/1", "bad.example/ok/", "allow"),
        2: ("mirror.example", "/a/", None, "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("m.mirror.example", "/a", None, "block"), 6: ("both.example", "/", None, "allow"),
        7: ("notbad.example", "/", None, "allow"), 8: ("", "", None, "allow")}


def test_link_ends_outside_the_table_vote_and_queries_tell_pages_apart(spark):
    rules = [url_filter.Rule("block", "bad.example", "/")]
    urls = ["http://a.example/page", "http://shop.example/item?id=1#top", "http://www.shop.example/item/?id=1",
            "http://shop.example/item?id=2", "http://shop.example/item"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, vote string")
    links = spark.createDataFrame([("http://a.example/page", "http://bad.example/x"),
                                   ("http://shop.example/item?id=1", "http://bad.example/y")], "src string, dst string")
    got = url_filter.filter_urls(pages, links, rules).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "block", "block", "allow", "allow"]
    assert {r.vote for r in got} == {"mine"}
    assert url_filter.filter_urls(pages.where("false"), links, rules).count() == 0


def test_site_rules_decide_pages_by_the_longest_fit(spark, tmp_path):
    want = {"http://a.org/x": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
            "http://en.example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://a.com/fr/": ("com/fr/", "allow"), "http://a.com/de/x": ("com/de/", "block")}
    rows = [(i, url, None) for i, url in enumerate(want)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = jobs.judged_urls(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(want.values())


def test_links_declared_in_pages(spark):
    html = ["<link href='https://a.example/x' rel=canonical>", "<p>rel=canonical</p>", None,
            '<META http-equiv="refresh" content="0; url=http://b.example/">']
    pages = spark.createDataFrame([(f"http://p.example/{i}", h) for i, h in enumerate(html)], "url string, html string")
    got = {tuple(r) for r in url_filter.declared_links(pages).collect()}
    assert got == {("http://p.example/0", "https://a.example/x"), ("http://p.example/3", "http://b.example/")}


def test_relative_links_are_resolved(spark):
    want = {"/x?q=http://o.example/": "https://p.example/x?q=http://o.example/", "//b.example/y": "https://b.example/y",
            "z": "https://p.example/a/b/z", "../z": "https://p.example/a/z", "../../../z": "https://p.example/z",
            "./z#f": "https://p.example/a/b/z#f", "?n=2": "https://p.example/a/b/c?n=2",
            "HTTP://c.example/": "HTTP://c.example/", "mailto:x@p.example": None}
    rows = [("https://p.example/a/b/c?k=1", f'<link rel="canonical" href="{t}">') for t in want]
    rows += [("https://q.example", '<meta http-equiv="refresh" content="0; url=next">'), ("no url", "<link rel=canonical href=/x>")]
    got = url_filter.declared_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.dst for r in got) == sorted([*filter(None, want.values()), "https://q.example/next"])


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 24))
    data = centres[rng.integers(0, 12, 900)] + 0.3 * rng.standard_normal((900, 24))
    data[100:160] = data[100]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()
    found = 0
    for query in range(0, 900, 50):
        far = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        want = np.lexsort((np.arange(900), far))[:10]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], far[[r.vec_id for r in mine]])
        found += len({r.vec_id for r in mine} & set(want.tolist()))
        if query == 100:
            assert [r.vec_id for r in mine] == want.tolist()
    assert len(got) == 180 and found >= 0.9 * 180


def test_quality_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(800):
        words = ["".join(rng.choices(["ba", "lo", "ne", "tir"], k=rng.randrange(1, 4))) for _ in range(60)]
        good = i % 4 != 0
        text = " ".join(words) + "." if good else "!! ".join(w.upper() for w in words)
        rows.append((i, text, good))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, good boolean")
    model = quality.train_quality(docs, F.col("good") & (F.col("doc_id") % 3 == 0))
    scored = quality.score_quality(docs, model).collect()
    assert all(0 <= r.quality_score <= 1 for r in scored)
    right = [(r.quality_score >= 0.3) == r.good for r in scored if r.good is not None]
    assert sum(right) >= 0.97 * len(right)
    untrained = quality.train_quality(docs, F.lit(False))
    assert {r.quality_score for r in quality.score_quality(docs, untrained).collect()} == {0.5}
