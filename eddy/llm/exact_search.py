"""Exact nearest vectors by inner product.

Vectors are keyed by their nearest pivot and their distance to it, and lie in
that order, so that a run of them is a ring around a pivot. For a query, the
triangle inequality bounds every score in a ring. Rings are opened from the
highest bound down, and the search stops when no ring left can reach the
query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, stored
from eddy.llm.vectors import best, matrix, stream_groups, usable_vectors
from eddy.sources.tables import read_table


class Rings:
    """One group's vectors, cut into rings of at most ``size`` vectors around one pivot."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray, size: int = 1024):
        pivot = rows.column("pivot").to_numpy()
        self.order = np.lexsort((rows.column("distance").to_numpy(), pivot))
        pivot = pivot[self.order]
        self.ids = rows.column("vec_id").to_numpy()[self.order]
        self.data = matrix(rows.column("data"))[self.order]
        distance = rows.column("distance").to_numpy()[self.order]
        cuts = {0, *(np.flatnonzero(np.diff(pivot)) + 1).tolist()}
        self.starts = np.array(sorted(cuts | {i for a, b in zip(sorted(cuts), [*sorted(cuts)[1:], len(pivot)]) for i in range(a, b, size)}))
        self.ends = np.append(self.starts[1:], len(pivot))
        self.center = pivots[pivot[self.starts]]
        self.near, self.far = distance[self.starts], distance[self.ends - 1]
        self.norm = np.sqrt(np.maximum.reduceat((self.data**2).sum(axis=1), self.starts))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ring, a score that no vector in it exceeds."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        products = queries @ self.center.T
        away = np.sqrt(np.maximum(length**2 + (self.center**2).sum(axis=1) - 2 * products, 0))
        gap = np.maximum(np.maximum(away - self.far, self.near - away), 0)
        bound = np.minimum(np.minimum((length**2 + self.norm**2 - gap**2) / 2, products + length * self.far), length * self.norm)
        return bound + 1e-6 * (1 + np.abs(bound))  # rounding

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's best ``k`` in the group, as rows (query_id, vec_id, score)."""
        bounds, least = self.bounds(queries), np.full(len(ids), -np.inf)
        pool = (np.zeros(0, int), np.zeros(0, "i8"), np.zeros(0))
        for ring in np.argsort(-bounds.max(axis=0)):
            open_ = np.flatnonzero(bounds[:, ring] >= least)
            if not len(open_):
                continue
            a, b = self.starts[ring], self.ends[ring]
            scores = queries[open_] @ self.data[a:b].T
            scores[ids[open_, None] == self.ids[a:b]] = -np.inf
            floor = least[open_]
            if b - a > k:
                floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
            pool = tuple(map(np.concatenate, zip(pool, (open_[row], self.ids[a + column], scores[row, column]))))
            order = np.lexsort((pool[1], -pool[2], pool[0]))
            rows = pool[0][order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            order, rank = order[rank < k], rank[rank < k]
            pool = tuple(x[order] for x in pool)
            full = rank == k - 1
            least[pool[0][full]] = pool[2][full]
        return ids[pool[0]], pool[1], pool[2]


def nearest_by_product(vectors: DataFrame, every: int, k: int, pivots: int = 256, group: int = 65_536) -> DataFrame:
    """For each vec_id divisible by ``every``, the ``k`` other vectors of highest inner product.

    ``vectors`` holds ``vec_id`` and ``data``. ``pivots`` vectors are sampled as
    pivots. Only vectors of the pivots' length (that of most) are compared.
    ``group`` bounds the vectors that a task holds at a time. The result has
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    usual = vectors.groupBy(F.length("data").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not usual:
        return best(spark.createDataFrame([], "query_id long, vec_id long, score double"), k)
    vectors = vectors.where(F.length("data") == usual["n"])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("data").toArrow()
    centers = matrix(sample[0])

    def assign(ids: list, data: list) -> Iterator[tuple]:
        x = np.frombuffer(b"".join(data), "f8").reshape(len(data), -1)
        away = (x**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1) - 2 * x @ centers.T
        pivot = away.argmin(axis=1)
        distance = np.linalg.norm(x - centers[pivot], axis=1)
        return zip(ids, data, pivot.tolist(), distance.tolist())

    index = stored(map_rows(vectors, assign, "vec_id long, data binary, pivot int, distance double", rows=4096), "pivot-index")
    n = usual["count"]
    parts = max(-(-n // group), min(spark.sparkContext.defaultParallelism, -(-n // 4096)))
    held = index.repartitionByRange(parts, "pivot", "distance", "vec_id").selectExpr(
        "spark_partition_id() as part", "0 as kind", "vec_id", "data", "pivot", "distance")
    held = stored(held, "pivot-rings")
    last = held.agg(F.max("part")).first()[0]
    asked = held.where(F.col("vec_id") % every == 0).selectExpr(
        f"explode(sequence(0, {last or 0})) as part", "2 as kind", "vec_id", "data", "pivot", "distance")
    found = stream_groups(held.union(asked), lambda rows: Rings(rows, centers), lambda rings, rows: [
        rings.search(rows.column("vec_id").to_numpy(), matrix(rows.column("data")), k)])
    return best(found, k)


def embedding_products(spark: SparkSession, root: str, scale: int = 64, every: int = 20, k: int = 20) -> DataFrame:
    """Exact top ``k`` by inner product of embeddings in fixed point, so that scores are whole numbers."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"), lambda x: np.floor(scale * x))
    return nearest_by_product(vectors, every, k).withColumn("score", F.col("score").cast("long"))
