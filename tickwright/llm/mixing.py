"""A training mix of sources in given proportions.

Each source gets a share of the wanted total in proportion to its weight, but no more than a
maximum number of epochs over its own text.  What a clamped source cannot take goes to the
others, again in proportion, until no source is above its limit.  A source is then taken whole
as often as its target allows, and once more for a seeded part of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.llm.storage import stored

#: Each source's documents fall into so many parts by a hash of their id.
PARTS = 1 << 16


def fill_to_weights(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Add ``target`` to rows with ``size`` and ``weight``, one row per source.

    The targets add up to ``total``, or to all limits of ``epochs`` times the size if these are
    less.  Sources without weight get nothing.  The level to which sources are filled rises in
    each round, and only sums over the sources reach the driver.
    """
    limit, weight = F.col("size") * F.lit(float(epochs)), F.greatest(F.col("weight"), F.lit(0.0))
    level = 0.0
    while True:
        full = limit <= F.lit(level) * weight
        taken, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full & (weight > 0), limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0))).first()
        if open_weight <= 0:
            break
        raised = (total - taken) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.when(weight > 0, F.least(limit, F.lit(level) * weight))
                              .otherwise(0.0))


def _draw(id_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column))


def _part(draw: Column) -> Column:
    return F.pmod(draw, F.lit(PARTS))


def plan_mix(sized: DataFrame, weights: DataFrame, share: float, epochs: float, seed: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, and how to take its documents.

    ``sized`` has ``id``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``.
    Every document is taken ``whole`` times, and once more if its seeded draw comes before
    (``last_part``, ``last_draw``).  That cut leaves the taken size within one document of the
    target.  Documents are counted by part first, so a large source is spread over many tasks.
    """
    drawn = sized.withColumn("draw", _draw("id", seed)).withColumn("part", _part(F.col("draw")))
    parts = stored(drawn.groupBy("source", "part").agg(F.sum("size").alias("size")), "mix-parts")
    sources = (parts.groupBy("source").agg(F.sum("size").alias("size"))
               .join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .drop("of"))
    sources = stored(sources, "mix-sources")
    total = (sources.agg(F.sum("size")).first()[0] or 0) * share
    filled = fill_to_weights(sources, total, epochs)
    plan = filled.select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-12))
        .otherwise(0).cast("int").alias("whole"))
    plan = plan.withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"),
                                              F.lit(0.0)))

    # The part in which the rest ends, then the draw within that part.
    by_part = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.coalesce(F.sum("size").over(by_part), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("of"))
    ends = (before.join(plan, same)
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
            .select("of", F.col("part").alias("last_part"), (F.col("rest") - F.col("before")).alias("open")))
    ends = stored(ends, "mix-ends")
    by_draw = (Window.partitionBy("source").orderBy("draw", "id")
               .rowsBetween(Window.unboundedPreceding, -1))
    last = (drawn.join(ends, same & (F.col("part") == F.col("last_part")))
            .withColumn("before", F.coalesce(F.sum("size").over(by_draw), F.lit(0)))
            .where(F.col("before") + F.col("size") / 2 <= F.col("open"))
            .groupBy("of").agg(F.max("draw").alias("last_draw")))
    plan = (plan.join(ends.withColumnRenamed("of", "_e"), F.col("of").eqNullSafe(F.col("_e")), "left")
            .join(last.withColumnRenamed("of", "_l"), F.col("of").eqNullSafe(F.col("_l")), "left"))
    return stored(plan.select("of", "source_size", "target", "whole", "last_part", "last_draw"), "mix-plan")


def with_repeats(documents: DataFrame, plan: DataFrame, id_column: str, source_column: str,
                 seed: int) -> DataFrame:
    """The documents with ``source_size``, ``target`` and ``repeats``: how often the mix takes each."""
    draw, part = _draw(id_column, seed), _part(_draw(id_column, seed))
    extra = ((part < F.col("last_part"))
             | ((part == F.col("last_part")) & (draw <= F.col("last_draw"))))
    joined = documents.join(plan, F.col(source_column).eqNullSafe(F.col("of")), "left")
    repeats = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")
    return (joined.withColumn("repeats", F.coalesce(repeats, F.lit(0)))
            .select(*documents.columns, "source_size", "target", "repeats"))


def repeated_rows(documents: DataFrame, repeats: str) -> DataFrame:
    """Every row as often as its ``repeats`` column says, without that column."""
    others = [c for c in documents.columns if c != repeats]
    return (documents.where(F.col(repeats) > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(repeats)))).select(*others))
