"""Embedding vectors as bytes, and searches that stream queries past groups of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import map_rows


def usable_vectors(table: DataFrame, change: Callable[[np.ndarray], np.ndarray | None]) -> DataFrame:
    """``vec_id`` and ``data``, the vector as 64-bit floats after ``change``.

    Null and empty vectors, those with null or non-finite components, those
    for which ``change`` gives None, and rows without a vec_id are left out.
    """
    def convert(ids: list, vectors: list) -> Iterator[tuple]:
        for i, v in zip(ids, vectors):
            if i is not None and v and None not in v:
                x = np.array(v, dtype="f8")
                if np.isfinite(x).all() and (x := change(x)) is not None:
                    yield i, x.tobytes()

    return map_rows(table.select(F.col("vec_id").cast("long"), "embedding"), convert, "vec_id long, data binary", rows=4096)


def stream_groups(rows: DataFrame, load: Callable[[pa.Table], object], answer: Callable[[object, pa.Table], Iterable[tuple]],
                  batch: int = 512) -> DataFrame:
    """Answer queries against groups of vectors, one group in memory at a time.

    ``rows`` has ``part`` (the group), ``kind`` (2 for queries, less for what
    the group holds) and further columns. ``load`` gets a group's own rows,
    ``answer`` what it returned with up to ``batch`` queries, and yields
    (query_id, vec_id, score).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, own, index = None, [], None
        for b in batches:
            at, parts, kinds = 0, b.column(0).to_numpy(), b.column(1).to_numpy()
            edges = np.flatnonzero((np.diff(parts) != 0) | (np.diff(kinds == 2) != 0)) + 1
            for end in [*edges, b.num_rows]:
                some, at = pa.Table.from_batches([b.slice(at, end - at)]), end
                if part != some.column(0)[0].as_py():
                    part, own, index = some.column(0)[0].as_py(), [], None
                if some.column(1)[0].as_py() != 2:
                    own.append(some)
                    continue
                if index is None and own:
                    index, own = load(pa.concat_tables(own)), []
                for start in range(0, some.num_rows if index is not None else 0, batch):
                    out = list(answer(index, some.slice(start, batch)))
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in map(np.concatenate, zip(*out))],
                                                         names=["query_id", "vec_id", "score"])

    return (rows.repartition("part").sortWithinPartitions("part", "kind")
            .mapInArrow(run, "query_id long, vec_id long, score double"))


def best(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores with their rank; ties go to the smaller vec_id."""
    return found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)")).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(data: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    values = data.to_pylist()
    return np.frombuffer(b"".join(values), "f8").reshape(len(values), -1)
