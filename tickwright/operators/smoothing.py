"""Exponential smoothing per key, computed in time chunks.

The recurrence ``y_t = (1 - alpha) * y_(t-1) + alpha * v_t`` is sequential, but it is linear:
a chunk of m values maps an incoming state ``E`` to ``decay * E + S`` with
``decay = (1 - alpha) ** m`` and ``S`` the chunk's result when started from zero.  So each
(key, chunk) is smoothed on its own with pandas inside a Spark task, one small pass over the
per-chunk summaries of each key carries the state across chunks, and a join on
(key, chunk) applies the carried state to every row.  No task ever holds more than one chunk
of one key, or the chunk summaries of one key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T


def _local_pass(alpha: float, order: list[str], values: list[str]):
    keep = 1.0 - alpha

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        n = len(pdf)
        extra = {"_decay": keep ** np.arange(1, n + 1, dtype=float)}
        for j, value in enumerate(values):
            v = pdf[value].to_numpy(dtype=float)
            s = np.empty(n)
            acc = 0.0
            for i, x in enumerate(v):
                acc = keep * acc + alpha * x
                s[i] = acc
            extra[f"_s{j}"] = s
        return pdf.assign(**extra)
    return run


def _carry_pass(keys: list[str], count: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="mergesort")
        out = pdf[keys + ["_chunk"]].copy()
        decay = pdf["_chunk_decay"].to_numpy(dtype=float)
        for j in range(count):
            state = float(pdf[f"_init{j}"].iloc[0])
            incoming = np.empty(len(pdf))
            for i, s in enumerate(pdf[f"_chunk_s{j}"].to_numpy(dtype=float)):
                incoming[i] = state
                state = decay[i] * state + s
            out[f"_in{j}"] = incoming
        return out
    return run


def smooth(df: DataFrame, keys: list[str], order: list[str], values: list[str] | str,
           alpha: float, inits: list[str] | str, chunk: str,
           outs: list[str] | str) -> DataFrame:
    """Add the exponentially smoothed ``values`` per key in ``order`` as ``outs``.

    ``inits`` name columns holding, per key, each series' state before the key's first row;
    ``chunk`` names the column that splits each key's rows (for example the day).  Several
    series with the same ``alpha`` are smoothed in the same passes.
    """
    values, inits, outs = ([values] if isinstance(values, str) else values,
                           [inits] if isinstance(inits, str) else inits,
                           [outs] if isinstance(outs, str) else outs)
    count = len(values)
    schema = T.StructType(df.schema.fields + [T.StructField("_decay", T.DoubleType())]
                          + [T.StructField(f"_s{j}", T.DoubleType()) for j in range(count)])
    local = df.groupBy(*keys, chunk).applyInPandas(_local_pass(alpha, order, values), schema)
    last = F.struct(*[F.col(c) for c in order])
    summary = (local.groupBy(*keys, chunk)
               .agg(F.max_by("_decay", last).alias("_chunk_decay"),
                    *[F.max_by(f"_s{j}", last).alias(f"_chunk_s{j}") for j in range(count)],
                    *[F.first(init).alias(f"_init{j}") for j, init in enumerate(inits)])
               .withColumnRenamed(chunk, "_chunk"))
    carry_schema = T.StructType([f for f in summary.schema.fields if f.name in keys]
                                + [T.StructField("_chunk", summary.schema["_chunk"].dataType)]
                                + [T.StructField(f"_in{j}", T.DoubleType())
                                   for j in range(count)])
    carried = summary.groupBy(*keys).applyInPandas(_carry_pass(keys, count), carry_schema) \
        .withColumnRenamed("_chunk", chunk)
    out = local.join(carried, keys + [chunk])
    for j, name in enumerate(outs):
        out = out.withColumn(name, F.col("_decay") * F.col(f"_in{j}") + F.col(f"_s{j}"))
    return out.drop("_decay", *[f"_s{j}" for j in range(count)],
                    *[f"_in{j}" for j in range(count)])
