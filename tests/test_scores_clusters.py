"""Anomaly scores against a pandas brute force; clusters on return shapes built here."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from compare import data_dir
from tickwright.operators.clustering import cluster_assets, return_shape_vectors
from tickwright.operators.trade_analytics import anomaly_scores
from tickwright.operators.trades import valid_trades
from tickwright.sources import tables


def _brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf[pdf.base.notna()].copy()
    pdf["minute"] = pdf.trade_time.dt.floor("min")
    pos = pdf.price_usd.where(pdf.price_usd > 0)
    pdf["median"] = pos.groupby([pdf.base, pdf.minute]).transform("median")
    notional = pdf.volume * pdf.price_usd
    pdf["size_x"] = np.log(notional.where(notional > 0))
    pdf["price_x"] = np.log(pos / pdf["median"])
    pdf = pdf.sort_values(["base", "trade_time", "partition", "offset"])
    prev = pdf.groupby("base").trade_time.shift(1)
    pdf["gap_x"] = np.log1p((pdf.trade_time - prev).dt.total_seconds())
    for n in ["size", "price", "gap"]:
        g = pdf.groupby("base")[f"{n}_x"]
        m, s = g.transform("mean"), g.transform(lambda x: x.std(ddof=0))
        pdf[f"{n}_z"] = ((pdf[f"{n}_x"] - m) / s).where(s > 0)
    return pdf.set_index(["partition", "offset"])


def test_anomaly_scores_match_brute_force(spark):
    root = data_dir("sf0.001")
    trades = valid_trades(tables.trade_messages(spark, root), ["base", "volume", "price_usd"])
    want = _brute_force(trades.toPandas())
    got = anomaly_scores(trades).toPandas().set_index(["partition", "offset"])
    assert len(got) == len(want)
    for n in ["size_z", "price_z", "gap_z"]:
        a, b = got[n].sort_index(), want[n].sort_index()
        both = a.notna() & b.notna()
        assert (a.notna() == b.notna()).all(), n
        assert np.allclose(a[both], b[both], rtol=1e-6, atol=1e-9), n


def test_assets_with_the_same_return_shape_cluster_together(spark):
    # Made-up hourly returns: two assets follow one shape, two follow its mirror image.
    t0 = dt.datetime(2024, 1, 1)
    shape = [math.sin(i / 3.0) for i in range(48)]
    rows = []
    for base, scale in (("a1", 1.0), ("a2", 3.0), ("b1", -1.0), ("b2", -2.0)):
        rows += [(base, t0 + dt.timedelta(hours=i), scale * x) for i, x in enumerate(shape)]
    returns = spark.createDataFrame(rows, "base string, hour_start timestamp, ret double")
    vectors = return_shape_vectors(returns)
    assert {len(r.features) for r in vectors.collect()} == {48}
    got = {r.base: r.cluster for r in cluster_assets(vectors, k=2, seed=3).collect()}
    assert got["a1"] == got["a2"] and got["b1"] == got["b2"] and got["a1"] != got["b1"]


def test_a_single_asset_forms_one_group(spark):
    # Made-up returns for the test: one asset only.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("a1", t0 + dt.timedelta(hours=i), math.sin(i)) for i in range(30)]
    returns = spark.createDataFrame(rows, "base string, hour_start timestamp, ret double")
    got = cluster_assets(return_shape_vectors(returns)).collect()
    assert [(r.base, r.cluster) for r in got] == [("a1", 0)]


def test_flat_and_new_assets_are_clustered_too(spark):
    # Made-up returns: one asset moves, one never does, one has a single hour.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("moves", t0 + dt.timedelta(hours=i), math.sin(i)) for i in range(30)]
    rows += [("flat", t0 + dt.timedelta(hours=i), 0.0) for i in range(30)] + [("new", t0, 0.5)]
    returns = spark.createDataFrame(rows, "base string, hour_start timestamp, ret double")
    got = {r.base: r.cluster for r in cluster_assets(return_shape_vectors(returns), k=2).collect()}
    assert set(got) == {"moves", "flat", "new"}
    assert got["flat"] == got["new"] != got["moves"]
