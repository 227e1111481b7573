"""Phrase search over text lines: an inverted index of words that a stream keeps current.

The lines of a micro-batch are laid end to end in segments, with a gap before
each line. The index says for each word of a segment at which places it
stands. A search takes only the words that occur in phrases, puts them back at
their places and follows each place through the phrases that may start there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eddy.functions.text import plain_words
from eddy.streaming.jobs import RECORD_ID, Job, distinct_arrivals, kafka_lines, start
from eddy.streaming.sinks import EpochTable

# Stands before each line of a segment. No word is a space.
GAP = " "
# Places in a segment; a longer line has one of its own.
SEGMENT = 1 << 20


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The lines of a task in runs of about ``SEGMENT`` words."""
    held, size = [], 0
    for batch in batches:
        ends = pc.fill_null(pc.list_value_length(batch["words"]), 0).to_numpy(zero_copy_only=False).cumsum()
        cuts = [0, *(np.flatnonzero(np.diff(ends // SEGMENT)) + 1).tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            if end > first:
                held.append(batch.slice(first, end - first))
                size += int(ends[end - 1] - (ends[first - 1] if first else 0))
            if size >= SEGMENT:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def word_positions(lines: DataFrame, batch: int = 0) -> DataFrame:
    """One row per word and segment of ``lines``: ``batch, segment, word, places, times``.

    ``batch`` and ``segment`` together name a segment. The row of the gaps also
    has the time of each line.
    """
    rows = lines.select(F.monotonically_increasing_id().alias("id"), "ts", plain_words("value").alias("words")).where(F.size("words") > 0)
    time = rows.schema["ts"].dataType.simpleString()
    schema = StructType.fromDDL(f"batch long, segment long, word string, places array<int>, times array<{time}>")
    types = to_arrow_schema(schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            piece = piece.combine_chunks()
            sizes = pc.list_value_length(piece["words"]).to_numpy()
            gaps = np.append(0, (sizes + 1).cumsum()[:-1])
            words = pc.list_flatten(piece["words"]).combine_chunks().dictionary_encode()
            places = np.delete(np.arange(len(words) + len(gaps)), gaps)
            codes = words.indices.to_numpy()
            ends = np.append(0, np.bincount(codes).cumsum())
            places = np.concatenate([places[np.argsort(codes, kind="stable")], gaps])
            n, times = len(words.dictionary) + 1, piece["ts"].combine_chunks()
            columns = [pa.repeat(batch, n), pa.repeat(piece["id"][0].as_py(), n), pa.concat_arrays([words.dictionary, pa.array([GAP], words.dictionary.type)]),
                       pa.ListArray.from_arrays(pa.array(np.append(ends, len(places)), pa.int32()), pa.array(places, pa.int32())),
                       pa.ListArray.from_arrays(pa.array([None] * (n - 1) + [0, len(times)], pa.int32()), times)]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types.types)], schema=types)

    return rows.mapInArrow(index, schema)


def phrase_index_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "word_positions_live", trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Add the words of arriving lines to a stored index."""
    sink = EpochTable(table_dir, view, combine=lambda rows: rows)  # segments stay as they are when micro-batches merge
    stream = distinct_arrivals(records.select(*RECORD_ID, "timestamp", "value"), repeats_within)
    write = lambda df, epoch: sink.write(word_positions(kafka_lines(df), int(epoch)), epoch)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), sink)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed = mixed * np.uint64(0xBF58476D1CE4E5B9) + right
    return mixed ^ mixed >> np.uint64(32)


def _runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all runs of 1, 2, 4 ... words, up to ``longest``."""
    size = 1
    while size <= min(longest, len(words)):
        yield size, words
        words, size = _mix(words[:-size], words[size:]), 2 * size


def _phrase(runs: np.ndarray, first: np.ndarray, size: int, n: np.ndarray | int) -> np.ndarray:
    """Hashes of ``n`` words from ``first`` on, told by the runs of ``size`` words at both ends (``size <= n <= 2 * size``)."""
    return _mix(runs[first], runs[first + n - size]) * np.uint64(0x94D049BB133111EB) + np.asarray(n).astype("u8")


_AGAIN = np.uint64(0xD6E8FEB86659FD93)  # gives a phrase its second bit


class PhraseFilter:
    """A bitmap that has every phrase and its first 1, 2, 4 ... words, and few others.

    Its size is bounded. If it fills up, searches look at more places in vain,
    but find the same.
    """

    def __init__(self, phrases: DataFrame):
        sizes = phrases.groupBy(F.size("words").alias("n")).count().collect()
        self.lengths = sorted(r.n for r in sizes)
        self.shift = 64 - min(28, max(15, (32 * sum(r["count"] for r in sizes)).bit_length()))
        shift, longest = np.uint64(self.shift), max(self.lengths, default=0)

        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = pc.list_value_length(batch["hashes"]).to_numpy()
                first, hashes = np.append(0, n.cumsum()[:-1]), pc.list_flatten(batch["hashes"]).to_numpy().view("u8")
                for size, runs in _runs(hashes, longest):
                    some = (n >= size) & (n < 2 * size)
                    whole = _phrase(runs, first[some], size, n[some])
                    keys = np.concatenate([runs[first[n >= size]], whole, whole * _AGAIN])
                    yield pa.RecordBatch.from_arrays([pa.array((keys >> shift).astype("i8") + 1)], names=["slot"])

        blocks = phrases.select(F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).mapInArrow(slots, "slot long").groupBy(
            F.bitmap_bucket_number("slot").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        bits = np.zeros((1 << 64 - self.shift) // 8, "u1")
        for r in blocks.toLocalIterator():
            bits[(r.block - 1) * 4096:r.block * 4096] = np.frombuffer(r.bits, "u1")
        self.bits = phrases.sparkSession.sparkContext.broadcast(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> np.uint64(self.shift)
        return (self.bits.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype("u1") & 1).astype(bool)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place, length and hash of what may be a phrase in a sequence of word hashes."""
        found = [(np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "u8"))]
        starts = np.arange(len(words))
        for size, runs in _runs(words, max(self.lengths, default=0)):
            starts = starts[:np.searchsorted(starts, len(runs))]
            starts = starts[self.has(runs[starts])]
            for n in self.lengths:
                if size <= n < 2 * size:
                    first = starts[starts + n <= len(words)]
                    keys = _phrase(runs, first, size, n)
                    some = self.has(keys) & self.has(keys * _AGAIN)
                    found.append((first[some], np.full(some.sum(), n), keys[some]))
        return tuple(map(np.concatenate, zip(*found)))


def _search_segment(known: PhraseFilter) -> Callable[[pa.Table], pa.Table]:
    def search_segment(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        words, counts = rows["word"].to_pylist(), pc.list_value_length(rows["places"]).to_numpy()
        gap, places = words.index(GAP), pc.list_flatten(rows["places"]).to_numpy()
        at = np.full(places.max() + 1, gap)  # words that no phrase has are left out like gaps
        at[places] = np.repeat(np.arange(len(words)), counts)
        first, n, keys = known.find(rows["hash"].to_numpy().view("u8")[at])
        line = np.searchsorted(rows["places"][gap].values.to_numpy(), first, "right") - 1
        times = rows["times"][gap].values
        # The places of one phrase side by side, by line.
        order = np.lexsort((line, keys))
        first, n, keys, line = first[order], n[order], keys[order], line[order]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        starts = np.flatnonzero(new)
        new_line = new | (np.diff(line, prepend=-1) != 0)
        lines = np.add.reduceat(new_line.astype("i8"), starts) if len(starts) else starts
        last = np.maximum.reduceat(times.cast(pa.int64()).to_numpy()[line], starts) if len(starts) else starts
        ids = [md5(" ".join([words[w] for w in at[i:i + k].tolist()]).encode()).hexdigest()
               for i, k in zip(first[starts].tolist(), n[starts].tolist())]
        return pa.table({"id": pa.array(ids, pa.string()), "lines": pa.array(lines, pa.int64()), "last_ts": pa.array(last, pa.int64()).cast(times.type)})

    return search_segment


def search(index: DataFrame, searches: DataFrame, value: str = "value") -> DataFrame:
    """``phrase, lines, last_ts`` for each different sequence of words in ``searches``.

    Each segment of the index counts its lines for the phrases that it has, so
    what is compared grows with the lines and not with the phrases' common words.
    """
    phrases = searches.select(F.array_join(plain_words(value), " ").alias("phrase")).where("phrase != ''").distinct().withColumn(
        "id", F.md5("phrase"))  # stands for texts of any length
    split = phrases.select(F.split("phrase", " ").alias("words"))
    wanted = split.select(F.explode(F.array_append("words", F.lit(GAP))).alias("word")).distinct()
    found = index.join(wanted, "word", "left_semi").select("batch", "segment", "word", F.xxhash64("word").alias("hash"), "places", "times")
    time = index.schema["times"].dataType.elementType.simpleString()
    counts = found.groupBy("batch", "segment").applyInArrow(
        _search_segment(PhraseFilter(split)), f"id string, lines long, last_ts {time}").groupBy("id").agg(
        F.sum("lines").alias("lines"), F.max("last_ts").alias("last_ts"))
    return phrases.join(counts, "id", "left").select("phrase", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "last_ts")
