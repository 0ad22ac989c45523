"""Nearest neighbours by few random projections and a kd-tree.

Gaussian projections are stable: the squared distance of two projected vectors is their true
squared distance times a chi-square variable.  Each block of vectors is indexed by a kd-tree over
its projections.  A query visits the leaves from the nearest on, verifies the vectors in them at
full precision, and stops when a better neighbour beyond the next leaf has become unlikely by
that distribution.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Dimensions of the projected space.
PROJECTED = 10
#: Chance that a true neighbour is near enough in the projected space to be visited.
CERTAINTY = 0.97
#: Vectors in a leaf, in one kd-tree, and queries that are sent to the tasks at once.
LEAF_ROWS, TREE_ROWS, QUERY_ROWS = 32, 50_000, 20_000


def chi_square_bound(freedom: int, chance: float) -> float:
    """The value that a chi-square variable stays below with this chance (Wilson-Hilferty)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(chance) * part ** 0.5) ** 3


class ProjectedTree:
    """A kd-tree over projections of vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        rng = np.random.default_rng(vectors.shape[1])
        self.axes = rng.standard_normal((vectors.shape[1], PROJECTED))
        points = vectors @ self.axes
        leaves, open_nodes = [], [np.arange(len(ids))]
        while open_nodes:
            rows = open_nodes.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            inside = points[rows]
            axis = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
            order = np.argpartition(inside[:, axis], len(rows) // 2)
            open_nodes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        order = np.concatenate(leaves)
        self.ends = np.concatenate(([0], np.cumsum([len(x) for x in leaves])))
        self.low = np.minimum.reduceat(points[order], self.ends[:-1])
        self.high = np.maximum.reduceat(points[order], self.ends[:-1])
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, ties to the smaller id."""
        point = vector @ self.axes
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        away = (gap ** 2).sum(axis=1)
        order = np.argsort(away, kind="stable")
        bound = chi_square_bound(PROJECTED, CERTAINTY)
        ids, found = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order):
            if len(found) == k and away[order[at]] > bound * found[-1] ** 2:
                break
            rows = np.concatenate([np.arange(self.ends[i], self.ends[i + 1]) for i in order[at:at + step]])
            rows = rows[self.ids[rows] != query]
            far = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
            ids, found = np.concatenate((ids, self.ids[rows])), np.concatenate((found, far))
            best = np.lexsort((ids, found))[:k]
            ids, found = ids[best], found[best]
            at, step = at + step, min(step * 2, 64)
        return ids, found


def _usable(vector: Column) -> Column:
    """No null, no component that is null or not finite, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (Euclidean distance) of near vectors.

    Each query is compared with every other row of the same vector length.  Rows without an id, or
    whose vector is null, zero or has null or non-finite components, take no part.  Queries are
    sent to the data in blocks of a fixed size, so neither side is ever held whole.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("id").isNotNull() & _usable(F.col("vector"))))
    queries = rows.where("asks").select("id", "vector")
    blocks = queries.count() // QUERY_ROWS + 1
    context = vectors.sparkSession.sparkContext
    found = None
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        asked = context.broadcast(list(zip(block["id"].to_pylist(), block["vector"].to_pylist())))

        def search(batches, asked=asked):
            def answer(parts):
                vectors = [np.asarray(v) for part in parts for v in part.column("vector").to_pylist()]
                ids = np.concatenate([part.column("id").to_numpy() for part in parts])
                lengths = np.array([len(v) for v in vectors])
                for length in np.unique(lengths):
                    at = np.flatnonzero(lengths == length)
                    tree = ProjectedTree(ids[at], np.stack([vectors[i] for i in at]))
                    for query, vector in asked.value:
                        if len(vector) == length:
                            near, far = tree.search(query, np.asarray(vector), k)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(near), query)), pa.array(near), pa.array(far)],
                                ["query_id", "vec_id", "score"])

            held = []
            for batch in batches:
                held += [batch] if batch.num_rows else []
                if sum(b.num_rows for b in held) >= TREE_ROWS:
                    yield from answer(held)
                    held = []
            if held:
                yield from answer(held)

        part = rows.select("id", "vector").mapInArrow(search, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
