"""Remove passages that an earlier document already has.

A passage is a window of 50 words. Each window names one of its grams of 8
words, the one with the smallest hash, as its anchor; equal windows name
equal anchors. So a document is cut into pieces, the windows next to each
other with one anchor, and only pieces with the same anchor can share a
window. Pieces that repeat whole are settled by their digests. What remains,
different pieces with the same anchor, is sharded by anchor; each shard gets
an FM-index, and searching it backwards finds the windows that an earlier
document has. Most text has anchors of its own and never leaves its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, stored, whole_text
from eddy.llm.fm_index import PassageIndex
from eddy.sources.tables import read_table

WINDOW = 50
GRAM = 8
# Pieces of an index; an anchor with more different pieces is dealt to several.
SHARD = 4096

_hashes: dict[bytes, int] = {}


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9) + right


def _digests(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams of 8 words and of all windows of 50."""
    if len(_hashes) > 1_000_000:  # the worker process remembers common words
        _hashes.clear()
    grams = np.array([_hashes.get(w) or _hashes.setdefault(w, xxhash.xxh64_intdigest(w)) for w in words], "u8")
    for size in (1, 2, 4):
        grams = _join(grams[:-size], grams[size:])
    wide = _join(grams[:-8], grams[8:])
    wide = _join(wide[:-16], wide[16:])
    return grams, _join(wide[:-18], wide[18:])


def cut_pieces(words: list[bytes]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Anchor, digest, first word and number of windows of each piece."""
    if len(words) < WINDOW:
        return [], [], [], []
    grams, windows = _digests(words)
    order = grams * np.uint64(0x9E3779B97F4A7C15)
    order ^= order >> np.uint64(31)
    anchors = np.lib.stride_tricks.sliding_window_view(order, WINDOW - GRAM + 1).argmin(1) + np.arange(len(windows))
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(windows)) - 1
    digests = _join(windows[first], windows[last]) + (last - first).astype("u8")
    return order[anchors[first]].view("i8").tolist(), digests.view("i8").tolist(), first.tolist(), (last - first + 1).tolist()


def document_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents: doc_id, mark, anchor, digest, start and windows."""
    def cut(ids: list, marks: list, texts: list) -> Iterator[tuple]:
        for doc_id, mark, text in zip(ids, marks, texts):
            yield doc_id, mark, *cut_pieces(text.encode().split())

    return map_rows(docs, cut, "doc_id long, mark long, anchor array<long>, digest array<long>, start array<int>, windows array<int>"
                    ).selectExpr("doc_id", "mark", "inline(arrays_zip(anchor, digest, start, windows))")


def _texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The words of wanted pieces, taken from the first document that has them."""
    def take(ids: list, texts: list, pieces: list) -> Iterator[tuple]:
        for doc_id, text, some in zip(ids, texts, pieces):
            words = text.encode().split()
            shards = {(p["anchor"], p["digest"]): (p["shard"], p["split"]) for p in some}
            for anchor, digest, start, windows in zip(*cut_pieces(words)):
                if at := shards.pop((anchor, digest), None):
                    yield *at, anchor, digest, doc_id, b" ".join(words[start:start + windows + WINDOW - 1])

    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "digest", "shard", "split")).alias("pieces"))
    return map_rows(docs.join(by_doc, "doc_id").select("doc_id", "text", "pieces"), take,
                    "shard long, split boolean, anchor long, digest long, doc_id long, words string")


def _search_shard(pieces: pa.Table) -> pa.Table:
    """Ranges of windows that an earlier document has; of split anchors also the hashes of all other windows."""
    split, anchors, digests, owners = (pieces.column(c).to_numpy() for c in ("split", "anchor", "digest", "doc_id"))
    texts = [w.encode().split() for w in pieces.column("words").to_pylist()]
    number = {w: i for i, w in enumerate(set().union(*texts), 1)}
    index = PassageIndex([np.array([number[w] for w in t]) for t in texts], owners, WINDOW)
    repeated = index.earliest() < np.repeat(owners, np.diff(index.starts))
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    first, end = edges[::2], edges[1::2]
    piece = np.searchsorted(index.starts, first, "right") - 1
    parts = [(piece, first - index.starts[piece], end - first, np.zeros(len(first), "i8"), np.zeros(len(first), bool))]
    for i in np.flatnonzero(split):
        new = np.flatnonzero(~repeated[index.starts[i]:index.starts[i + 1] - WINDOW])
        parts.append((np.full(len(new), i), new, np.ones(len(new), "i8"), _digests(texts[i])[1][new].view("i8"), np.ones(len(new), bool)))
    piece, start, windows, window, single = map(np.concatenate, zip(*parts))
    return pa.table({"anchor": anchors[piece], "digest": digests[piece], "doc_id": owners[piece], "from": start.astype("i4"),
                     "windows": windows.astype("i4"), "window": window, "single": single})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Ranges of windows that also start in a document with a smaller doc_id: doc_id, mark, start and windows.

    ``docs`` has doc_id, mark (which tells rows with one doc_id apart) and text.
    """
    pieces = stored(document_pieces(docs), "pieces")
    kinds = stored(pieces.groupBy("anchor", "digest").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")), "piece-kinds")
    anchors = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("doc_id").alias("a"), F.max("last").alias("b"))
                     .where("kinds > 1 and a < b").select("anchor", "kinds"), "shared-anchors")
    shards = (anchors.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0] // SHARD) + 1
    wanted = kinds.join(anchors, "anchor").selectExpr(
        "anchor", "digest", "doc_id", f"kinds > {SHARD} as split",
        f"pmod(xxhash64(anchor, pmod(digest, kinds div {SHARD} + 1)), {shards}L) as shard")
    found = stored(_texts_of(wanted, docs).groupBy("shard").applyInArrow(
        _search_shard, "anchor long, digest long, doc_id long, from int, windows int, window long, single boolean"), "shared-windows")
    # What no earlier document of its own shard has may still be in another shard of the same anchor.
    single = found.where("single")
    older = single.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    across = single.join(older.select("window", "first"), "window").where("doc_id > first")
    within = found.where("not single").unionByName(across.select(found.columns)).selectExpr(
        "anchor", "digest", "doc_id as first", "from", "windows as some")
    # A later document's copy of a whole piece goes whole.
    copies = pieces.join(kinds.where("doc_id < last").selectExpr("anchor", "digest", "doc_id as first"), ["anchor", "digest"]).where("doc_id > first")
    parts = pieces.join(within, ["anchor", "digest"]).where("doc_id = first")
    return copies.select("doc_id", "mark", "start", "windows").union(
        parts.selectExpr("doc_id", "mark", "start + from as start", "some as windows"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, its number of words, how many were removed, and the text that is left.

    A word goes if it lies in 50 words in a row that also start in a
    document with a smaller doc_id, whether or not they are removed there.
    Words are what ASCII white space separates, and come back joined by
    single spaces. Null and empty texts have no words. Documents without a
    doc_id keep all words and take none from others, and so do rows with the
    same doc_id among each other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), whole_text()).withColumn("mark", F.xxhash64("text"))
    ranges = repeated_windows(rows.where("doc_id is not null").select("doc_id", "mark", "text"))
    by_doc = ranges.groupBy("doc_id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def cut(ids: list, texts: list, starts: list, windows: list) -> Iterator[tuple]:
        for doc_id, text, some, sizes in zip(ids, texts, starts, windows):
            words = text.encode().split()
            n = len(words)
            if some:
                depth = np.zeros(n + 1, "i8")
                np.add.at(depth, np.array(some), 1)
                np.add.at(depth, np.array(some) + np.array(sizes) + WINDOW - 1, -1)
                words = [words[i] for i in np.flatnonzero(depth.cumsum()[:-1] == 0).tolist()]
            yield doc_id, n, n - len(words), b" ".join(words)

    return map_rows(rows.join(by_doc, ["doc_id", "mark"], "left").select("doc_id", "text", "starts", "windows"), cut,
                    "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words left in every document, with a digest of its remaining text."""
    return without_repeats(read_table(spark, root, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) as kept_sha256")
