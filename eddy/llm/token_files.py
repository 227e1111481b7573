"""Token ids of a corpus as ORC files.

Documents lie in ascending ``doc_id`` order over files that each cover a
range of ids. ORC run-length encodes the integers, keeps minima and maxima
per stripe and row group, and a Bloom filter on ``doc_id``, so a reader can
take stripes in parallel and skip those that can't hold a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import whole_text
from eddy.llm.tokens import checksum, text_encoder, tokenizer_path
from eddy.session import run_dir
from eddy.sources.tables import read_table


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, stripe_bytes: int = 64 << 20) -> None:
    """Write each document's ids, ended by ``end_id``, to ORC files under ``path``.

    Columns: ``doc_id``, ``part`` (number of the file's range, ascending with
    doc_id), ``start_in_part`` (ids before the document in its part) and
    ``ids``. A null text counts as empty and leaves only the end id; null
    doc_ids come first; rows that repeat a doc_id are all kept, side by side.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                ids = encoder.encode(some.column(1).to_pylist(), end_id)
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(ids), part, dtype="i4")), pa.array(start + ends[:-1]),
                     pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), values)],
                    names=["doc_id", "part", "start_in_part", "ids"])
                start += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), whole_text()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, "doc_id long, part int, start_in_part long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", stripe_bytes).option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows; filters on ``doc_id`` skip stripes by their statistics and Bloom filters."""
    return spark.read.schema("doc_id long, part int, start_in_part long, ids array<int>").orc(path)


def token_digests(files: DataFrame) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and the ids' CRC-32."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [checksum(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(ends).astype("i8")), pa.array(sums, type=pa.int64())],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])

    rows = files.mapInArrow(digest, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long")
    # One row per part: the sizes come from the files' row counts, not the ids.
    sizes = files.groupBy("part").agg(F.max(F.col("start_in_part") + F.size("ids")).alias("size"))
    before = sizes.selectExpr("part", "sum(size) over (order by part) - size as before")
    return rows.join(before, "part").selectExpr("doc_id", "before + start_in_part as start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Write all documents' token ids to files and return what the files hold, per document."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(tokenizer), end_id)
    return token_digests(read_token_files(spark, path))
