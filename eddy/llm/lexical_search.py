"""Rank all documents for texts given as queries, such as benchmark items, by the words they share.

Scores follow the BM25 formula in whole numbers, so that they are the same
on every machine and ties are real. The items' distinct terms form a compact
vocabulary; tiles of it, as items x terms weights, are multiplied with terms
x documents impacts by dense matrix products. A tile is kept so narrow that
its sums stay below 2**53, where 64-bit floats are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, stored, whole_text
from eddy.sources.tables import read_table

# A document's length counts for 90%. An impact is below a million.
LENGTH_SHARE = 90
IMPACT = 1_000_000
TERMS, DOCS = 2048, 1024  # of a tile
NO_ID = 2**63 - 1  # sorts documents without a doc_id last

# Letters and digits stay, A-Z in lower case, and so does every byte of other alphabets; the rest separates.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for null."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def item_blocks(items: DataFrame, most_items: int = 2048, most_terms: int = 1 << 18) -> Iterator[list[tuple[int, set[bytes]]]]:
    """Items with their distinct terms, in blocks whose size doesn't depend on the number of items."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id"), "text").toLocalIterator():
        if found := set(terms(text)):
            if block and (len(block) == most_items or size + len(found) > most_terms):
                yield block
                block, size = [], 0
            block.append((item_id, found))
            size += len(found)
    if block:
        yield block


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: doc_id, their number ``n``, and which of the vocabulary it holds how often."""
    def count(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            if found := terms(text):
                held = Counter(filter(vocabulary.__contains__, found))
                yield doc_id, len(found), [vocabulary[t] for t in held], list(held.values())

    return map_rows(docs.select(F.col("doc_id").cast("long"), whole_text()), count,
                    "doc_id long, n long, terms array<int>, times array<long>")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores; equal ones by ascending id, so ties at the edge are settled right."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _products(weights: np.ndarray, length: np.ndarray, held: np.ndarray, times: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Items x documents scores of one tile of documents.

    ``length`` is each document's length term; its words are given as
    vocabulary numbers ``held`` with ``times`` in document ``at``.
    """
    impacts = 1000 * IMPACT * times // (1000 * times + 8 * length[at])
    used, row = np.unique(held, return_inverse=True)
    scores = np.zeros((len(weights), len(length)), "i8")
    for first in range(0, len(used), most):
        some = (row >= first) & (row < first + most)
        tile = np.zeros((min(most, len(used) - first), len(length)))
        tile[row[some] - first, at[some]] = impacts[some]
        scores += (weights[:, used[first:first + most]] @ tile).astype("i8")
    return scores


def _search_block(docs: DataFrame, block: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(found for _, found in block))))}
    held = stored(postings(docs, vocabulary), "postings")
    n_docs, n_terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the vocabulary
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
    most = min(TERMS, (2**53 - 1) // (IMPACT * max(1, *rarity, 1)))
    rows, columns = zip(*((i, vocabulary[t]) for i, (_, found) in enumerate(block) for t in found))
    rows, columns, rarity = np.array(rows), np.array(columns), np.array(rarity, "f8")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(block), len(vocabulary)))
        weights[rows, columns] = rarity[columns]
        scores, ids = np.zeros((len(block), 0), "i8"), np.zeros((len(block), 0), "i8")
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS):
                own, n, which, times = batch.slice(start, DOCS).columns
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * n.to_numpy() * n_docs // n_terms
                at = np.repeat(np.arange(len(own)), which.value_lengths().to_numpy())
                more = _products(weights, length, which.flatten().to_numpy(), times.flatten().to_numpy(), at, most)
                new = np.broadcast_to(own.fill_null(NO_ID).to_numpy(), more.shape)
                scores, ids = _best(np.hstack([scores, more]), np.hstack([ids, new]), k)
        item, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[item, place]), pa.array(scores[item, place])],
                                         names=["item", "doc_id", "score"])

    found = held.mapInArrow(rank, "item long, doc_id long, score long").withColumn(
        "rank", F.expr("row_number() over (partition by item order by score desc, doc_id)")).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "item long, item_id long")
    return found.join(F.broadcast(names), "item").selectExpr("item_id", "rank", f"nullif(doc_id, {NO_ID}) as doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank, doc_id and score.

    Equal scores rank by ascending doc_id, documents without one last. Null
    and empty texts hold no terms and never match. Rows that repeat a doc_id
    or an item_id are documents and items of their own. Items come in blocks
    of bounded size; all documents are read once for each block.
    """
    found = [_search_block(docs, block, k) for block in item_blocks(items)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else empty


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
