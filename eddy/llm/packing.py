"""Pack token sequences of documents into as few fixed-length sequences as possible.

Minimum bin slack: each sequence starts with the longest piece left, and a
subset-sum over the other lengths, kept as the bits of one integer, finds
the fullest way to complete it. Pieces of equal length are
interchangeable, so this runs on the histogram of lengths, which has at most
as many rows as a sequence has tokens. Each combination is used as often as
its lengths last, and the pieces then take their places by rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from eddy.llm.common import stored, unused, whole_text
from eddy.llm.tokens import checksum, text_encoder, tokenizer_path
from eddy.sources.tables import read_table


class Places(NamedTuple):
    """Where pieces of one length go: those of rank ``first`` and after, ``each`` to a sequence."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, with repeats, whose sum comes closest to ``room`` from below; longer pieces first."""
    reach, steps = 1, []
    mask = (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (reach | reach << length) & mask
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> list[Places]:
    """Places for all pieces, given how many there are of each length from 1 to ``size``."""
    left, used, sequence, plan = {k: v for k, v in counts.items() if v}, dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = sorted([longest, *fullest({k: v for k, v in rest.items() if v}, size - longest)], reverse=True)
        each = {k: chosen.count(k) for k in chosen}
        times, offset = min(left[k] // n for k, n in each.items()), 0
        for length, n in each.items():
            plan.append(Places(length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids, ended by ``end_id``, in pieces of at most ``size``; only the first may be shorter.

    A null text counts as empty and leaves one piece with the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                out = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist(), end_id)):
                    n = len(ids) // 4
                    starts = [0, *range(n % size or size, n, size)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                        part = ids[4 * a:4 * b]
                        out.append((doc_id, piece, a, b - a, checksum(part), np.frombuffer(part, "<i4") if with_ids else None))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(c, type=t) for c, t in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns[:6 if with_ids else 5], names=names[:6 if with_ids else 5])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(cut, schema)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``size``).

    Any further columns are kept. An empty table gives an empty result. Dealing
    the pieces in order reads them twice, so they should be stored.
    """
    row, part_name, rank_name = unused(pieces, "_row", "_part", "_rank")
    # In order of length, a piece's rank follows from its row number in its
    # partition and the sizes of the partitions before, however many pieces
    # share a length.
    numbered = stored(
        pieces.repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece")
        .withColumn(row, F.monotonically_increasing_id()), "ranked-pieces")
    part = F.shiftright(row, 33)
    sizes = numbered.groupBy(part.alias(part_name), "length").count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, size)
    # Rows with a length before a partition: one row per partition and length in it.
    firsts = sizes.selectExpr(part_name, "length", f"sum(count) over (partition by length order by {part_name})"
                              f" - sum(count) over (partition by {part_name} order by length) as _shift")
    by_length: dict[int, np.ndarray] = {
        k: np.array([p[1:] for p in plan if p.length == k], dtype="i8") for k in counts}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (lengths, ranks))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for k in np.unique(length):
                own, places = length == k, by_length[int(k)]
                first, each, begin, at = places[np.searchsorted(places[:, 0], rank[own], "right") - 1].T
                copy, slot = np.divmod(rank[own] - first, each)
                sequence[own], offset[own] = begin + copy, at + slot * k
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=names)

    ranked = (numbered.withColumn(part_name, part).join(firsts, [part_name, "length"])
              .select(*(numbered[c] for c in pieces.columns), (F.col(row).bitwiseAND(2**33 - 1) + firsts["_shift"]).alias(rank_name)))
    lengths, ranks = ranked.columns.index("length"), len(ranked.columns) - 1
    names = [*pieces.columns, "sequence_id", "offset"]
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def with_ids(packed: DataFrame, texts: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Packed pieces with their token ``ids``, encoded again from the texts.

    Both tables have ``mark``, which tells texts apart. Ids take several times
    the room of the texts, so they are made where they are needed instead of
    being moved along while pieces are placed.
    """
    own = [c for c in packed.columns if c != "mark"]
    places = packed.groupBy("mark").agg(F.collect_list(F.struct(*own)).alias("pieces"))
    each = texts.groupBy("mark").agg(F.first("text").alias("text")).join(places, "mark").select("text", "pieces")
    schema = StructType([*(packed.schema[c] for c in own), StructField("ids", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                placed, found = some.column(1), encoder.encode(some.column(0).to_pylist(), end_id)
                which = np.repeat(np.arange(some.num_rows), placed.value_lengths().to_numpy())
                rows = pa.RecordBatch.from_struct_array(placed.flatten())
                ids = [np.frombuffer(found[i], "<i4", n, 4 * start) for i, start, n in zip(
                    which.tolist(), rows.column("start").to_pylist(), rows.column("length").to_pylist())]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.list_(pa.int32()))], names=schema.names)

    return each.mapInArrow(encode, schema)


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each whole sequence, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 2,
                     size: int = 1024) -> DataFrame:
    """All documents' pieces with their places in sequences of at most ``size`` tokens."""
    pieces = cut_pieces(read_table(spark, root, "documents"), tokenizer_path(tokenizer), end_id, size)
    return pack(stored(pieces, "token-pieces"), size)
