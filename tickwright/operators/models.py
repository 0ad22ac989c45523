"""Learned models over hourly per-asset features (Spark ML pipelines).

Features come from aggregates of the feeds, one row per (asset, hour), so training data is
bounded by assets times hours.  Each model is trained on the earlier hours and scored on the
later ones (a time split, never a random one, so no future hour leaks into training).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.functions.time import bucket_start


def hourly_trade_features(trades: DataFrame) -> DataFrame:
    """Per (base, hour): trade count, log USD volume, buy share and imbalance."""
    t = trades.where(F.col("base").isNotNull()).withColumn(
        "_n", F.col("volume") * F.col("price_usd"))
    agg = t.groupBy("base", bucket_start(F.col("trade_time"), "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("_n"), F.lit(0.0)).alias("volume_usd"),
        F.coalesce(F.sum(F.when(F.col("direction") == "buy", F.col("_n"))), F.lit(0.0))
        .alias("_buy"),
        F.coalesce(F.sum(F.when(F.col("direction") == "sell", F.col("_n"))), F.lit(0.0))
        .alias("_sell"))
    side = F.col("_buy") + F.col("_sell")
    return agg.select("base", "hour_start", "trades", "volume_usd",
                      F.when(side > 0, F.col("_buy") / side).otherwise(0.5).alias("buy_share"),
                      F.when(side > 0, (F.col("_buy") - F.col("_sell")) / side).otherwise(0.0)
                      .alias("imbalance"))


def time_split(df: DataFrame, time_col: str, train_fraction: float = 0.8) -> tuple[DataFrame,
                                                                                  DataFrame]:
    """(train, test): rows before and from the cut at ``train_fraction`` of the time span."""
    span = df.select(F.unix_seconds(F.min(time_col)).alias("lo"),
                     F.unix_seconds(F.max(time_col)).alias("hi"))
    cut = span.select((F.col("lo") + (F.col("hi") - F.col("lo")) * train_fraction)
                      .cast("long")).scalar()
    secs = F.unix_seconds(F.col(time_col))
    return df.where(secs < cut), df.where(secs >= cut)


def _lags(df: DataFrame, col: str, n: int, names: str) -> tuple[DataFrame, list[str]]:
    w = Window.partitionBy("base").orderBy("hour_start")
    out, cols = df, []
    for k in range(1, n + 1):
        out = out.withColumn(f"{names}_{k}", F.lag(col, k - 1).over(w))
        cols.append(f"{names}_{k}")
    return out, cols


def direction_dataset(closes: DataFrame, hourly: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with features and ``label`` = 1 when the next hour closes higher.

    The label is null for an asset's newest hour; earlier hours without a close in the next one are
    left out.  Returns are those of this and the two hours before it, 0 where a close is missing.
    """
    w = Window.partitionBy("base").orderBy("hour_start")
    c = (closes.where(F.col("close") > 0)
         .withColumn("_prev_h", F.lag("hour_start").over(w))
         .withColumn("_prev_c", F.lag("close").over(w))
         .withColumn("_next_h", F.lead("hour_start").over(w))
         .withColumn("_next_c", F.lead("close").over(w)))
    one = F.expr("INTERVAL 1 HOUR")
    c = c.withColumn("ret", F.when(F.col("_prev_h") == F.col("hour_start") - one,
                                   F.log(F.col("close") / F.col("_prev_c"))))
    ret_cols = [f"ret_{k + 1}" for k in range(3)]
    for k, name in enumerate(ret_cols):
        earlier = F.lag("hour_start", k).over(w) == F.col("hour_start") - F.expr(f"INTERVAL {k} HOURS")
        c = c.withColumn(name, F.when(earlier, F.lag("ret", k).over(w)))
    data = c.where(F.col("_next_h").isNull() | (F.col("_next_h") == F.col("hour_start") + one)).withColumn(
        "label", (F.col("_next_c") > F.col("close")).cast("double"))
    data = data.join(hourly, ["base", "hour_start"], "left").fillna(
        {"trades": 0, "volume_usd": 0.0, "buy_share": 0.5, "imbalance": 0.0})
    data = data.withColumn("log_volume", F.log1p("volume_usd")).fillna(0.0, subset=ret_cols)
    features = ret_cols + ["trades", "log_volume", "buy_share", "imbalance"]
    return data.select("base", "hour_start", "close", "label", *features), features


def fit_direction_model(train: DataFrame, features: list[str]):
    """A scaled logistic regression pipeline fitted on ``train``."""
    stages = [VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
              StandardScaler(inputCol="_raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                 regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def dense_hourly_volume(hourly: DataFrame) -> DataFrame:
    """Hourly USD volume per asset on every hour from its first to last trade hour (zeros
    filled), generated per (asset, day) so no array exceeds 24 hours."""
    span = hourly.groupBy("base").agg(F.min("hour_start").alias("_lo"),
                                      F.max("hour_start").alias("_hi"))
    days = span.select("base", "_lo", "_hi", F.explode(F.sequence(
        F.date_trunc("day", "_lo"), F.date_trunc("day", "_hi"), F.expr("INTERVAL 1 DAY")))
        .alias("_d"))
    grid = days.select("base", F.explode(F.sequence(
        F.greatest("_d", "_lo"), F.least(F.col("_d") + F.expr("INTERVAL 23 HOURS"), F.col("_hi")),
        F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return (grid.join(hourly.select("base", "hour_start", "volume_usd", "trades"),
                      ["base", "hour_start"], "left")
            .fillna({"volume_usd": 0.0, "trades": 0}))


def volume_dataset(dense: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with lagged log volumes, hour of day and ``label`` = next hour's log volume, null for an
    asset's newest hour."""
    w = Window.partitionBy("base").orderBy("hour_start")
    d = dense.withColumn("log_volume", F.log1p("volume_usd"))
    d = d.withColumn("label", F.lead("log_volume").over(w))
    data, lag_cols = _lags(d, "log_volume", 3, "lv")
    data = data.withColumn("lv_24", F.lag("log_volume", 23).over(w))
    data = data.withColumn("hour_sin", F.sin(F.hour("hour_start") * (2 * 3.141592653589793 / 24)))
    data = data.withColumn("hour_cos", F.cos(F.hour("hour_start") * (2 * 3.141592653589793 / 24)))
    features = lag_cols + ["lv_24", "trades", "hour_sin", "hour_cos"]
    return (data.fillna(0.0, subset=features)
            .select("base", "hour_start", "volume_usd", "label", *features), features)


def fit_volume_model(train: DataFrame, features: list[str]):
    """A linear regression pipeline on log volumes fitted on ``train``."""
    stages = [VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
              LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def expm1(col: Column) -> Column:
    return F.exp(col) - F.lit(1.0)
