"""Learned jobs judged on held-out later hours."""

import numpy as np

from compare import data_dir
from tickwright.plans import models


def test_volume_forecast_beats_naive_baselines(spark):
    v = models.volume_forecast_model(spark, data_dir("sf0.01")).toPandas()
    assert len(v) > 100 and (v.forecast_usd >= 0).all()
    # The newest hour of an asset has a forecast for the coming one.
    assert v[v.next_volume_usd.isna()].groupby("base").size().eq(1).all() and v.next_volume_usd.isna().any()
    v = v[v.next_volume_usd.notna()]
    actual = np.log1p(v.next_volume_usd)
    model = np.sqrt(np.mean((np.log1p(v.forecast_usd) - actual) ** 2))
    persistence = np.sqrt(np.mean((np.log1p(v.volume_usd) - actual) ** 2))
    mean = np.sqrt(np.mean((actual.mean() - actual) ** 2))
    assert model < persistence and model < mean


def test_direction_model_scores_held_out_hours(spark):
    root = data_dir("sf0.01")
    d = models.price_direction_model(spark, root).toPandas()
    assert len(d) > 50
    assert d.probability_up.between(0, 1).all()
    assert set(d.prediction.unique()) <= {0.0, 1.0}
    assert ((d.probability_up > 0.5) == (d.prediction == 1.0)).all()
    assert d.label.isna().any()
    d = d[d.label.notna()]
    accuracy = (d.label == d.prediction).mean()
    majority = max(d.label.mean(), 1 - d.label.mean())
    # Hourly direction of a random-walk-like feed: the model must not fall clearly below
    # always guessing the more common side.
    assert accuracy >= majority - 0.08
