"""Clustering of assets by the shape of their hourly return series."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from tickwright.operators.sequence import materialize


def return_shape_vectors(returns: DataFrame) -> DataFrame:
    """One row per asset: its hourly returns on the common hour grid, z-normalised.

    ``returns`` has ``base, hour_start, ret``.  Hours without a return count as zero; the
    vector length is the number of hours spanned by all returns, so vectors are comparable.
    Each vector is bounded by the time span, not by the trade or tick volume.  An asset whose
    returns are all the same has no shape: its vector is zero.
    """
    span = returns.select(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    lo = span.select("lo").scalar()
    hours = span.select(((F.unix_seconds("hi") - F.unix_seconds("lo")) / 3600 + 1)
                        .cast("int")).scalar()
    idx = ((F.unix_seconds("hour_start") - F.unix_seconds(lo)) / 3600).cast("int")
    per = returns.withColumn("_i", idx).groupBy("base").agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("ret").alias("_m"), F.stddev_pop("ret").alias("_s"),
        F.map_from_entries(F.collect_list(F.struct("_i", "ret"))).alias("_r"))
    per = per.withColumn("_h", hours)
    grid = F.transform(F.sequence(F.lit(0), F.col("_h") - 1),
                       lambda i: F.coalesce(F.element_at("_r", i), F.lit(0.0)))
    scale = F.when(F.col("_s") > 1e-12, 1 / F.col("_s")).otherwise(0.0)
    shaped = per.withColumn("_v", F.transform(grid, lambda x: x * scale))
    return shaped.select("base", "returns", array_to_vector("_v").alias("features"))


def cluster_assets(vectors: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of the shape vectors: ``base, cluster, returns``."""
    vectors = materialize(vectors)  # counted, fitted and assigned
    n = vectors.count()
    if n < 2:
        # One asset (or none) forms a single group; k-means needs at least two clusters.
        return vectors.select("base", F.lit(0).alias("cluster"), "returns")
    model = KMeans(k=max(2, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("base", F.col("cluster").cast("int"), "returns")
