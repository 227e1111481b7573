"""Join texts whose word n-grams overlap, and group them into classes.

Candidates share a band of MinHash values. Each candidate pair is compared a
few values at a time and dropped as soon as the posterior probability that
it reaches the threshold falls below a tolerance. What survives is gathered
into families, and within a family every pair is verified exactly on its
sets of n-grams, so links are counted without writing out pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, stored, whole_text
from eddy.sources.tables import read_table

BANDS, PER_BAND, STEP = 24, 4, 16
_RANDOM = np.random.default_rng(1)
_BYTES = _RANDOM.integers(1, 2**64, 256, dtype="u8")
_BASE = 0x9E3779B97F4A7C15
_SCALE = _RANDOM.integers(1, 2**64, BANDS * PER_BAND, dtype="u8") | np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    n = 1 << 20
    up, down = (np.cumprod(np.full(n, b, dtype="u8")) for b in (_BASE, pow(_BASE, -1, 2**64)))
    return up, down


def ngram_hashes(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams.

    A text with fewer words has one n-gram, itself; one without words has
    none. The hash is a rolling one over the bytes, taken piece by piece.
    """
    tokens, out = text.split(), []
    up, down = _powers()
    step = 50_000
    for at in range(0, max(1, len(tokens) - words + 1), step):
        part = " ".join(tokens[at:at + step + words - 1]).encode("utf-8", "surrogatepass")
        if not part:
            break
        if len(part) >= len(up):  # words of extreme length
            some = tokens[at:at + step + words - 1]
            grams = [" ".join(some[i:i + words]).encode("utf-8", "surrogatepass") for i in range(max(1, len(some) - words + 1))]
            out.append(np.array([int.from_bytes(hashlib.md5(g).digest()[:8], "little") for g in grams], dtype="u8"))
            continue
        data = np.frombuffer(part, dtype="u1")
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(_BYTES[data] * up[:len(data)])])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        if len(starts) >= words:
            starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
        else:
            starts, ends = starts[:1], ends[-1:]
        h = (sums[ends] - sums[starts]) * down[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        out.append(h ^ (h >> np.uint64(32)))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, "u8")


def minhashes(grams: np.ndarray) -> np.ndarray:
    """One minimum per hash function over the n-grams."""
    low = np.full(len(_SCALE), 2**64 - 1, dtype="u8")
    for at in range(0, len(grams), 512):
        low = np.minimum(low, (grams[at:at + 512, None] * _SCALE).min(axis=0))
    return low


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of values compared, in steps: the matches below which a pair is dropped.

    With a uniform prior, the probability that the similarity reaches the
    threshold after m matches in n is that of at most m successes in n + 1
    trials at the threshold.
    """
    fewest = []
    for n in range(STEP, BANDS * PER_BAND + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return fewest


class Links:
    """Which of ``n`` rows are connected; ``label`` holds the smallest row of each one's part."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]


def _likely_links(group: np.ndarray, marks: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Label rows by the likely links among rows of the same (adjacent) group."""
    links, size = Links(len(group)), 1
    while size < len(group):
        a = np.flatnonzero(group[:-size] == group[size:])
        if not len(a):
            break
        a = a[links.label[a] != links.label[a + size]]
        matches = np.zeros(len(a), dtype=int)
        for i, least in enumerate(fewest):
            cols = slice(i * STEP, (i + 1) * STEP)
            matches = matches + (marks[a, cols] == marks[a + size, cols]).sum(axis=1)
            keep = matches >= least
            a, matches = a[keep], matches[keep]
        links.add(a, a + size)
        size += 1
    return links.label


def _groups(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.Table]:
    """Tables of whole groups from sorted batches; a group has equal values in the first columns."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        last = [rest.column(i)[-1].as_py() for i in range(columns)]
        lo, hi = 0, rest.num_rows - 1
        while lo < hi:  # the last group's first row
            mid = (lo + hi) // 2
            if [rest.column(i)[mid].as_py() for i in range(columns)] == last:
                hi = mid
            else:
                lo = mid + 1
        # Sorted rows: equal values are adjacent, and only the end equals the last.
        if lo:
            yield rest.slice(0, lo)
            rest = rest.slice(lo)
    if rest is not None and rest.num_rows:
        yield rest


def _cells(df: DataFrame, chunks: str) -> DataFrame:
    """Split each group into ``chunks`` (an expression) chunks, and deal them to cells so that any two rows meet in one.

    Rows get a chunk by hash and go to the cell of every pair of chunks that has theirs. ``_mixed`` tells the cells of
    two chunks, where only pairs across the chunks are new.
    """
    return (df.withColumn("_k", F.expr(f"cast({chunks} as int)"))
            .withColumn("_chunk", F.expr("cast(pmod(xxhash64(rep), _k) as int)"))
            .withColumn("_other", F.explode(F.expr("sequence(0, _k - 1)")))
            .withColumn("_cell", F.expr("least(_chunk, _other) * _k + greatest(_chunk, _other)"))
            .withColumn("_mixed", F.expr("_chunk != _other")).drop("_other", "_k"))


def connected(edges: DataFrame) -> DataFrame:
    """The smallest member of each id's component: columns ``id`` and ``root``.

    ``edges`` has columns ``a`` and ``b``. Every round points each node's
    larger neighbours, then its smaller ones, to the smallest of them; long
    chains fold in a number of rounds that grows with their logarithm.
    """
    def pointed(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return pairs.join(least, "a")

    edges, before = edges.where("a != b").select("a", "b"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        large = pointed(both).where("b > a").selectExpr("b as a", "m as b").where("a != b").distinct()
        small = pointed(large)
        edges = stored(small.selectExpr("b as a", "m as b").union(small.selectExpr("a", "m as b")).where("a != b").distinct(), "component-edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.selectExpr("a as id", "b as root")
        before = now


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: a digest of its words, its number of n-grams, its band keys and one byte per MinHash value."""
    def sign(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            grams = ngram_hashes(text, words)
            if len(grams):
                low = minhashes(grams)
                rows = low.reshape(BANDS, PER_BAND)
                keys = (rows * _SCALE[:PER_BAND]).sum(axis=1, dtype="u8") * np.uint64(_BASE) + np.arange(BANDS, dtype="u8")
                digest = hashlib.md5(" ".join(text.split()).encode("utf-8", "surrogatepass")).digest()
                yield doc_id, digest, len(grams), keys.view("i8"), (low >> np.uint64(40)).astype("u1").tobytes()
            else:
                yield doc_id, None, 0, None, None

    return map_rows(docs, sign, "doc_id long, digest binary, grams long, bands array<long>, marks binary")


def likely_families(texts: DataFrame, threshold: float, tolerance: float, most: int = 2048) -> DataFrame:
    """Gather texts (``rep``, ``bands``, ``marks``) that are likely linked: columns ``id`` and ``root``."""
    fewest = fewest_matches(threshold, tolerance)
    bands = texts.select("rep", F.explode("bands").alias("band"))
    shared = bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    rows = (_cells(shared, f"ceil(n / {most})").join(texts.select("rep", "marks"), "rep").select("band", "_cell", "rep", "marks")
            .repartition("band", "_cell").sortWithinPartitions("band", "_cell"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 2):
            band, cell, rep = (table.column(i).to_numpy() for i in range(3))
            marks = np.frombuffer(b"".join(table.column(3).to_pylist()), "u1").reshape(len(rep), -1)
            group = np.concatenate([[0], np.cumsum((band[1:] != band[:-1]) | (cell[1:] != cell[:-1]))])
            root = _likely_links(group, marks, fewest)
            own = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(rep[own]), pa.array(rep[root[own]])], names=["a", "b"])

    return connected(stored(rows.mapInArrow(link, "a long, b long").distinct(), "likely-links"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    sizes = [len(s) for s in sets]
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), uses[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype="f4")
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        block = np.zeros((len(sets), 4096), dtype="f4")
        block[row[a:b], column[a:b] - at] = 1
        shared += block @ block.T
    return shared


def verified_links(texts: DataFrame, words: int, threshold: float, most: int = 1_000_000, most_texts: int = 2048) -> DataFrame:
    """Exact links within families (``family``, ``rep``, ``grams``, ``text``): rep, its links in a cell, and a root there.

    A cell holds about ``most_texts`` texts or ``most`` n-grams, whichever is reached first, and twice that where two
    chunks meet.
    """
    sizes = texts.groupBy("family").agg(F.sum("grams").alias("n"), F.count("*").alias("texts"))
    chunks = f"greatest(ceil(n / {most}), ceil(texts / {most_texts}))"
    rows = (_cells(texts.join(sizes, "family"), chunks).select("family", "_cell", "rep", "_chunk", "_mixed", "text")
            .repartition("family", "_cell").sortWithinPartitions("family", "_cell", "rep"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, mixed, reps, chunks, sets = None, False, [], [], []

        def done() -> pa.RecordBatch:
            shared, n, chunk = _overlaps(sets), np.array([len(s) for s in sets]), np.array(chunks)
            links, counts = Links(len(reps)), np.zeros(len(reps), dtype="i8")
            for at in range(0, len(reps), 256):  # a few rows at a time keep the intermediate matrices small
                some = slice(at, at + 256)
                linked = shared[some] >= threshold * (n[some, None] + n - shared[some]) - 1e-6
                if mixed:  # pairs within a chunk meet in its own cell
                    linked &= chunk[some, None] != chunk
                a, b = np.nonzero(linked)
                a, b = a[a + at != b] + at, b[a + at != b]
                counts += np.bincount(a, minlength=len(reps))
                links.add(a, b)
            rep = np.array(reps)
            return pa.RecordBatch.from_arrays([pa.array(rep), pa.array(counts), pa.array(rep[links.label])],
                                              names=["rep", "links", "root"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] != key:
                    if len(reps) > 1:
                        yield done()
                    key, mixed, reps, chunks, sets = row[:2], row[4], [], [], []
                if not reps or reps[-1] != row[2]:
                    reps.append(row[2])
                    chunks.append(row[3])
                    sets.append(ngram_hashes(row[5], words))
        if len(reps) > 1:
            yield done()

    return rows.mapInArrow(verify, "rep long, links long, root long")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document: ``class_id``, ``n_links`` and ``copy_of``.

    Two texts are linked if the Jaccard similarity of their word n-grams
    reaches ``threshold``. A class holds what links connect and is named
    after its smallest doc_id; ``n_links`` counts the different texts a
    document is linked with; ``copy_of`` is the smallest doc_id with the same
    words. Texts without words (null, empty, white space) are linked with
    nothing. Rows without a doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), whole_text())
    signed = stored(signatures(texts, words), "text-signatures")
    first = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"))
    copies = stored(signed.join(first, "digest").select("doc_id", "rep"), "text-copies")
    reps = signed.join(first, (signed["digest"] == first["digest"]) & (signed["doc_id"] == first["rep"]), "left_semi").select(
        F.col("doc_id").alias("rep"), "grams", "bands", "marks").dropDuplicates(["rep"])
    reps = stored(reps, "different-texts")
    likely = likely_families(reps, threshold, tolerance)
    families = likely.union(likely.select(F.col("root").alias("id"), "root").distinct())
    members = reps.select("rep", "grams").join(families.selectExpr("id as rep", "root as family"), "rep")
    links = stored(verified_links(members.join(texts.withColumnRenamed("doc_id", "rep"), "rep"), words, threshold), "verified-links")
    classes = connected(links.selectExpr("rep as a", "root as b"))
    counts = links.groupBy("rep").agg(F.sum("links").alias("n_links"))
    found = counts.join(classes.withColumnRenamed("id", "rep"), "rep", "left")
    return (
        signed.where("digest is null").selectExpr("doc_id", "doc_id as rep").union(copies).join(found, "rep", "left")
        .selectExpr("doc_id", "coalesce(root, rep) as class_id", "coalesce(n_links, 0L) as n_links", "rep as copy_of")
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word n-grams, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, root, "documents"))
