"""Approximate nearest neighbours by cosine, from a neighbour graph.

NN-descent builds the graph: it starts from exact neighbours within small
random parts of the space and then, in rounds of Spark joins, compares the
neighbours of each vector's neighbours with one another and keeps the best.
Vectors are dealt into shards of bounded size; a query walks each shard's
graph greedily, always opening the closest vectors seen so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import stored
from eddy.llm.vectors import best, matrix, stream_groups, usable_vectors
from eddy.sources.tables import read_table

EDGES = "part int, v long, u long, score float"


def _unit(data: np.ndarray) -> np.ndarray:
    return (data / np.linalg.norm(data, axis=1)[:, None]).astype("f4")


def first_neighbours(nodes: DataFrame, k: int, cell: int = 400) -> DataFrame:
    """Exact neighbours within cells of two random partitions of each shard."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def shard() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(held)
            part, ids, x = table.column(0)[0].as_py(), table.column(1).to_numpy(), _unit(matrix(table.column(2)))
            for seed in (1, 2):
                pick = np.random.default_rng(seed).choice(len(x), -(-len(x) // cell), replace=False)
                own = (x @ x[pick].T).argmax(axis=1)
                for c in np.unique(own):
                    members = np.flatnonzero(own == c)
                    for some in np.array_split(members, -(-len(members) // (4 * cell))):
                        if len(some) > 1:
                            near = x[some] @ x[some].T
                            np.fill_diagonal(near, -9)
                            n = min(k, len(some) - 1)
                            u = np.argpartition(-near, n - 1, axis=1)[:, :n]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(u.size, part, "i4")), pa.array(np.repeat(ids[some], n)), pa.array(ids[some][u].ravel()),
                                 pa.array(np.take_along_axis(near, u, 1).ravel())], names=["part", "v", "u", "score"])

        for batch in batches:
            parts, at = batch.column(0).to_numpy(), 0
            for end in [*(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]:
                some, at = pa.Table.from_batches([batch.slice(at, end - at)]), end
                if held and held[0].column(0)[0] != some.column(0)[0]:
                    yield from shard()
                    held.clear()
                held.append(some)
        if held:
            yield from shard()

    return nodes.select("part", "node", "data").repartition("part").sortWithinPartitions("part").mapInArrow(link, EDGES)


def closest(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` best different neighbours of each vector."""
    return (edges.repartition("v").groupBy("part", "v", "u").agg(F.max("score").alias("score"))
            .withColumn("_n", F.expr("row_number() over (partition by v order by score desc, u)")).where(F.col("_n") <= k).drop("_n"))


def descend(edges: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """One round: compare the neighbours of every vector, to and from it, with one another."""
    least = edges.groupBy("v").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    # A vector that many have as a neighbour takes part with k of them.
    back = (edges.selectExpr("part", "u as v", "v as u").withColumn(
        "_n", F.expr("row_number() over (partition by v order by xxhash64(u), u)")).where(F.col("_n") <= k).drop("_n"))
    known = nodes.select(F.col("node").alias("u"), "data").join(least.withColumnRenamed("v", "u"), "u")
    around = (edges.select("part", "v", "u").union(back).distinct().join(known, "u")
              .selectExpr("part", "v", "u", f"if(n < {k}, -9F, least) as least", "data").repartition("v").sortWithinPartitions("v"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = table if rest is None else pa.concat_tables([rest, table])
            if rest is None or not rest.num_rows:
                continue
            v = rest.column(1).to_numpy()
            end = len(v) if batch is None else int(np.searchsorted(v, v[-1]))  # the last group may go on
            for a, b in _slices(v[:end], 256):
                yield _better(rest.slice(a, b - a), v[a:b])
            rest = rest.slice(end)

    return closest(edges.union(around.mapInArrow(compare, EDGES)), k)


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _slices(v: np.ndarray, groups: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold up to ``groups`` whole groups of sorted ``v``."""
    starts = np.flatnonzero(np.r_[True, np.diff(v) != 0])[::groups] if len(v) else []
    yield from zip(starts, [*starts[1:], len(v)])


def _better(rows: pa.Table, v: np.ndarray) -> pa.RecordBatch:
    """Pairs within each group that beat the first one's worst neighbour."""
    starts = np.flatnonzero(np.r_[True, np.diff(v) != 0])
    group = np.cumsum(np.r_[True, np.diff(v) != 0]) - 1
    slot = np.arange(len(v)) - starts[group]
    u, least, x = rows.column(2).to_numpy(), rows.column(3).to_numpy(), _unit(matrix(rows.column(4)))
    size = slot.max() + 1
    block, where = np.zeros((len(starts), size, x.shape[1]), "f4"), np.full((len(starts), size), -1)
    block[group, slot], where[group, slot] = x, np.arange(len(v))
    near = block @ block.transpose(0, 2, 1)
    floor = np.where(where >= 0, least[where], np.inf)
    good = (near > floor[:, :, None]) & (where >= 0)[:, None, :]
    good[:, np.arange(size), np.arange(size)] = False
    g, i, j = np.nonzero(good)
    a, b = where[g, i], where[g, j]
    return pa.RecordBatch.from_arrays([pa.array(rows.column(0).to_numpy()[a]), pa.array(u[a]), pa.array(u[b]), pa.array(near[g, i, j])],
                                      names=["part", "v", "u", "score"])


class Graph:
    """A shard's vectors and links, for greedy search."""

    def __init__(self, rows: pa.Table, entries: int = 256):
        kind = rows.column("kind").to_numpy()
        nodes, edges = rows.filter(pa.array(kind == 0)), rows.filter(pa.array(kind == 1))
        self.ids, self.data = nodes.column("a").to_numpy(), matrix(nodes.column("data"))
        self.members, self.unit = nodes.column("members").to_pylist(), _unit(self.data)
        order = np.argsort(self.ids)
        v, u = (order[np.searchsorted(self.ids[order], edges.column(c).to_numpy())] for c in ("a", "b"))
        both = np.unique(np.concatenate([v * len(order) + u, u * len(order) + v]))
        self.to, self.starts = both % len(order), np.searchsorted(both // len(order), np.arange(len(order) + 1))
        self.entry = np.random.default_rng(0).choice(len(order), min(entries, len(order)), replace=False)

    def walk(self, query: np.ndarray, beam: int) -> np.ndarray:
        """The up to ``beam`` closest vectors met, opened an eighth of the beam at a time."""
        seen, opened = np.zeros(len(self.ids), bool), np.zeros(len(self.ids), bool)
        held, score = self.entry, self.unit[self.entry] @ query
        seen[held] = True
        while True:
            if len(held) > beam:
                keep = np.argpartition(-score, beam)[:beam]
                held, score = held[keep], score[keep]
            closed = np.flatnonzero(~opened[held])
            if not len(closed):
                return held
            now = held[closed[np.argsort(-score[closed])[:max(1, beam // 8)]]]
            opened[now] = True
            near = np.unique(np.concatenate([self.to[self.starts[i]:self.starts[i + 1]] for i in now]))
            near = near[~seen[near]]
            seen[near] = True
            held, score = np.append(held, near), np.append(score, self.unit[near] @ query)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> Iterator[tuple]:
        """Each query's best ``k`` found, scored exactly on the original vectors."""
        for i, q, unit in zip(ids, queries, _unit(queries)):
            found = self.walk(unit, beam)
            score = self.data[found] @ q / (np.linalg.norm(self.data[found], axis=1) * np.linalg.norm(q))
            pairs = [(s, m) for s, f in zip(score.tolist(), found) for m in self.members[f] if m != i]
            pairs = sorted(pairs, key=lambda p: (-p[0], p[1]))[:k]
            yield np.full(len(pairs), i), np.array([m for _, m in pairs], "i8"), np.array([s for s, _ in pairs], "f8")


def nearest_by_cosine(vectors: DataFrame, every: int, k: int, links: int = 16, rounds: int = 3, beam: int = 160,
                      shard: int = 8192) -> DataFrame:
    """For each vec_id divisible by ``every``, about the ``k`` nearest other vectors by cosine.

    ``vectors`` holds ``vec_id`` and ``data``, none of length zero; only those
    with as many components as most take part. Equal vectors are one node of
    the graph. ``links``, ``rounds`` and ``beam`` trade time for recall. The
    result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    usual = vectors.groupBy(F.length("data").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not usual:
        return best(spark.createDataFrame([], "query_id long, vec_id long, score double"), k)
    vectors = stored(vectors.where(F.length("data") == usual["n"]), "graph-vectors")
    parts = -(-usual["count"] // shard)
    # No query can need more than the first k + 1 of equal vectors.
    firsts = vectors.withColumn("_n", F.expr("row_number() over (partition by data order by vec_id)")).where(F.col("_n") <= k + 1)
    nodes = stored(firsts.groupBy("data").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("members"))
                   .withColumn("part", F.expr(f"cast(pmod(xxhash64(node), {parts}) as int)")), "graph-nodes")
    edges = stored(closest(first_neighbours(nodes, links), links), "graph-edges")
    for _ in range(rounds):
        edges = stored(descend(edges, nodes, links), "graph-edges")
    rows = nodes.selectExpr("part", "0 as kind", "node as a", "cast(null as long) as b", "members", "data").union(
        edges.selectExpr("part", "1", "v", "u", "null", "null")).union(
        vectors.where(F.col("vec_id") % every == 0).selectExpr(f"explode(sequence(0, {parts - 1}))", "2", "vec_id", "null", "null", "data"))
    return best(stream_groups(rows, Graph, lambda graph, rows: graph.search(
        rows.column("a").to_numpy(), matrix(rows.column("data")), k, beam)), k)


def embedding_neighbours(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """About the ``k`` nearest embeddings by cosine."""
    return nearest_by_cosine(usable_vectors(read_table(spark, root, "embeddings"), lambda x: x if x.any() else None), every, k)
