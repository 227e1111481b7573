"""Kafka records: the live source and the landed copy of a topic.

Spark's Kafka source yields rows of ``key, value, topic, partition, offset,
timestamp, timestampType``. A landed copy of a topic keeps that shape, and an
at-least-once landing may hold a record more than once; a record is
identified by ``(topic, partition, offset)``, and copies are identical.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.text import decode_utf8
from eddy.sources.tables import read_table

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
KAFKA_COLUMNS = [f.name for f in KAFKA_SCHEMA.fields]

# The identity of a Kafka record.
RECORD_ID = ["topic", "partition", "offset"]


def parse_topics(topics: str | Iterable[str] | None) -> list[str] | None:
    """A comma-separated topic list as names, white space around each name dropped."""
    if topics is None:
        return None
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return [n.strip() for n in names if n.strip()]


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "latest",
    group_id_prefix: str | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Stream a list of Kafka topics as one stream of records.

    Offsets are tracked per partition in the query's checkpoint, so a
    restarted query resumes where the last committed batch ended.
    ``starting_offsets`` may also be a JSON map of per-partition offsets,
    as :func:`resume_offsets_json` builds from an offset log.
    ``min_partitions`` splits large Kafka partitions over more tasks, and
    ``max_offsets_per_trigger`` bounds a micro-batch. With
    ``fail_on_data_loss`` the query stops when offsets it still needed were
    deleted by retention, instead of skipping them. Needs the
    ``spark-sql-kafka`` connector on the cluster's class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topics(topics)))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*KAFKA_COLUMNS)


def resume_offsets_json(resume: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from ``topic, partition, resume_offset`` rows.

    One row per Kafka partition, so the map is small; it is the only thing
    brought to the driver.
    """
    import json

    offsets: dict[str, dict[str, int]] = {}
    for r in resume.select("topic", "partition", "resume_offset").collect():
        offsets.setdefault(r["topic"], {})[str(r["partition"])] = int(r["resume_offset"])
    return json.dumps(offsets, sort_keys=True)


def landed_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a landed copy of Kafka topics, stored as table ``name``.

    See :func:`spread` for inputs stored in too few files to keep every core busy.
    """
    return spread(read_table(spark, root, name).select(*KAFKA_COLUMNS))


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hash-partition records by id when the scan yields fewer tasks than the cluster has cores.

    A landed table stored as one small file is scanned by one task, which
    would then parse every message alone. Spreading by record id costs one
    shuffle, which the later de-duplication by record id reuses instead of
    shuffling again. Large inputs already scan in many tasks and are left as
    they are, so their parse runs map-side before any shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * 2, *(keys or RECORD_ID))


def stream_landed_records(
    spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the landed Kafka files in ``folder`` matching ``file_glob``.

    New files that land in the folder are picked up by later triggers; the
    file source records which files it has read in the query checkpoint.
    """
    reader = spark.readStream.schema(KAFKA_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def select_topics(df: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    """Keep records of the listed topics (exact names); ``None`` keeps every topic."""
    names = parse_topics(topics)
    return df if names is None else df.where(F.col("topic").isin(names))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per Kafka record; whole repeats from an at-least-once landing collapse.

    Rows equal in ``(topic, partition, offset)`` are copies of one record and
    equal in every column, so de-duplicating on all columns keeps the same
    rows while letting Spark use a hash aggregation with map-side combining.
    """
    return df.distinct()


def decode_values(df: DataFrame) -> DataFrame:
    """Message text and time of each record with a value; the key is dropped."""
    return df.where(F.col("value").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        decode_utf8("value").alias("value"),
        F.col("timestamp").alias("ts"),
    )
