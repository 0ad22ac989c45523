"""Approximate and sampled results against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from tickwright.operators.trades import valid_trades, with_notional
from tickwright.plans import trades
from tickwright.sources import tables


def _exact_notionals(spark, root):
    t = with_notional(valid_trades(tables.trade_messages(spark, root)))
    rows = t.where("base IS NOT NULL AND notional > 0").select("base", "notional").collect()
    out = {}
    for r in rows:
        out.setdefault(r.base, []).append(r.notional)
    return {k: sorted(v) for k, v in out.items()}


def test_quantile_ranks_within_one_percent(spark):
    root = data_dir("sf0.01")
    exact = _exact_notionals(spark, root)
    for r in trades.trade_size_quantiles(spark, root).collect():
        values = exact[r.base]
        n = len(values)
        assert r.trades == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_distinct_estimate_within_tolerance(spark):
    root = data_dir("sf0.01")
    t = valid_trades(tables.trade_messages(spark, root)).where("base IS NOT NULL")
    exact = {r.h: r.n for r in t.groupBy(F.date_trunc("hour", "trade_time").alias("h"))
             .agg(F.countDistinct("base").alias("n")).collect()}
    got = trades.distinct_assets_hourly_approx(spark, root).collect()
    assert len(got) == len(exact)
    assert all(abs(r.assets - exact[r.hour_start]) <= 0.1 * exact[r.hour_start] for r in got)


def test_sample_is_reproducible_and_covers_every_asset(spark):
    root = data_dir("sf0.01")
    a = trades.stratified_trade_sample(spark, root, fraction=0.2, seed=7)
    b = trades.stratified_trade_sample(spark, root, fraction=0.2, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    t = valid_trades(tables.trade_messages(spark, root)).where("base IS NOT NULL")
    sizes = {r.base: r["count"] for r in t.groupBy("base").count().collect()}
    got = {r.base: r["count"] for r in a.groupBy("base").count().collect()}
    assert set(got) == set(sizes)
    for base, n in sizes.items():
        if n * 0.2 >= 100:
            assert 0.8 * n * 0.2 <= got[base] <= 1.2 * n * 0.2
    assert a.select("partition", "offset").distinct().count() == a.count()
