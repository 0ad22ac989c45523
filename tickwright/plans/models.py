"""Learned jobs: next-hour price direction and next-hour USD volume per asset."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.operators import models as m
from tickwright.operators.price_analytics import closes
from tickwright.operators.prices import price_ticks, usable_ticks
from tickwright.operators.sequence import materialize
from tickwright.operators.trades import valid_trades
from tickwright.session import use_utc
from tickwright.sources import tables


def price_direction_model(spark: SparkSession, root: str, train_fraction: float = 0.8) -> DataFrame:
    """Predict whether each asset's next-hour close is above this hour's.

    Features: the last three hourly log returns of the price feed and the hour's trade
    count, log USD volume, buy share and imbalance from the trade feed.  A logistic
    regression is trained on the earlier hours; the result holds its predictions for the
    held-out later hours: ``base, hour_start, label, prediction, probability_up``.  An asset's newest
    hour has no label yet: its row is the forecast for the coming hour.
    """
    use_utc(spark)
    ticks = usable_ticks(price_ticks(tables.price_messages(spark, root)))
    hourly = m.hourly_trade_features(valid_trades(tables.trade_messages(spark, root),
                                                  ["base", "direction", "volume", "price_usd"]))
    data, features = m.direction_dataset(closes(ticks, "1 hour", "hour_start"), hourly)
    # The small hourly table is stored, so that fitting does not read the raw feeds in every round.
    train, test = m.time_split(materialize(data), "hour_start", train_fraction)
    model = m.fit_direction_model(train.where("label is not null"), features)
    scored = model.transform(test)
    return scored.select("base", "hour_start", "label", "prediction",
                         vector_to_array("probability")[1].alias("probability_up"))


def volume_forecast_model(spark: SparkSession, root: str, train_fraction: float = 0.8) -> DataFrame:
    """Forecast each asset's next-hour USD trade volume.

    A linear regression on log volumes (lags of 1-3 and 24 hours, trade count, hour of day)
    is trained on the earlier hours of a zero-filled hourly series; the result holds the
    held-out forecasts: ``base, hour_start, volume_usd, next_volume_usd, forecast_usd``.  An asset's
    newest hour has a forecast for the coming hour, whose volume is still null.
    """
    use_utc(spark)
    trades = valid_trades(tables.trade_messages(spark, root),
                          ["base", "direction", "volume", "price_usd"])
    dense = m.dense_hourly_volume(m.hourly_trade_features(trades))
    data, features = m.volume_dataset(dense)
    train, test = m.time_split(materialize(data), "hour_start", train_fraction)
    model = m.fit_volume_model(train.where("label is not null"), features)
    scored = model.transform(test)
    return scored.select("base", "hour_start", "volume_usd",
                         m.expm1(F.col("label")).alias("next_volume_usd"),
                         F.greatest(m.expm1(F.col("prediction")), F.lit(0.0)).alias("forecast_usd"))
