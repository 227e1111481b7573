"""Streaming jobs: the word counts, the topic-a windows, the archive and their variants.

Each builder takes a streaming DataFrame (from Kafka, a socket, or landed
files standing in for them), wires it to a checkpointed query and returns
the :class:`~pyspark.sql.streaming.StreamingQuery` plus the sink to read
results from. Transform logic is shared with the batch queries, so a stream
replayed from stored records gives the same answer as the batch query.

Jobs reading at-least-once copies of Kafka topics drop repeated records first
when ``repeats_within`` says so (see :func:`distinct_arrivals`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.json import parse_messages, reject_reason, with_columns_once, with_reject_reason
from eddy.functions.text import bucket, decode_utf8, epoch_seconds
from eddy.operators import offsets as O
from eddy.operators import tables as Tb
from eddy.operators import windows as W
from eddy.operators import words as Wd
from eddy.streaming.sinks import BatchAppender, EpochTable

RECORD_ID = ["topic", "partition", "offset"]


@dataclass
class Job:
    """A started streaming query and the sink holding its results."""

    query: StreamingQuery
    sink: EpochTable | None = None
    on_end: Callable[[], None] | None = None

    def run_to_end(self) -> "Job":
        """Block until the query stops (an ``availableNow`` run stops by itself).

        Work that waits for the input to end, such as appending batches still
        open, runs afterwards.
        """
        self.query.awaitTermination()
        err = self.query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")
        if self.on_end is not None:
            self.on_end()
        return self


def start(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``trigger`` as for ``DataStreamWriter.trigger``."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


# For ``repeats_within``: a copy of a record may come at any later time.
EVER = "ever"


def distinct_arrivals(records: DataFrame, repeats_within: str | None = None) -> DataFrame:
    """Drop repeated Kafka records (same topic, partition and offset).

    A Kafka source never delivers an offset twice to one checkpointed query,
    so by default nothing is looked for. At-least-once copies of a topic do
    repeat records: ``"ever"`` remembers every record id, which is exact, and
    a duration such as ``"10 minutes"`` remembers ids for that long in
    processing time, so state stays bounded on an endless copy.
    """
    if repeats_within is None:
        return records
    if repeats_within == EVER:
        return records.dropDuplicates(RECORD_ID)
    return (
        records.withColumn("_arrival", F.current_timestamp())
        .withWatermark("_arrival", repeats_within)
        .dropDuplicatesWithinWatermark(RECORD_ID)
        .drop("_arrival")
    )


# ---------------------------------------------------------------- word counts

WORD_COUNT_KEYS = ["batch_id", "batch_time", "name"]


def word_count_table(path: str, view: str | None) -> EpochTable:
    """Per-micro-batch word counts; readers see the counts summed per batch and name."""
    return EpochTable(path, view, keys=WORD_COUNT_KEYS, values=["count"])


def _count_lines(lines: DataFrame) -> DataFrame:
    return Wd.word_counts(Wd.split_words(Wd.with_batch(lines)))


def word_count_job(
    lines: DataFrame, table_dir: str, checkpoint: str, view: str | None = "word_counts_live",
    trigger: dict | None = None, keep_hours: int | None = None,
) -> Job:
    """Count tokens of ``value, ts`` lines per 5-second batch into a live, replay-safe table.

    With ``keep_hours``, only batches less than that much older than the newest
    one stay in the table, and expired ones leave storage while the stream
    runs. A late record counts if its batch is still kept.
    """
    sink = word_count_table(table_dir, view)
    newest: list[int] = []  # the newest batch seen so far

    def write(df: DataFrame, epoch: int) -> None:
        sink.write(_count_lines(df), epoch)

    def write_kept(df: DataFrame, epoch: int) -> None:
        spark, counts = df.sparkSession, _count_lines(df).persist()
        try:
            if not newest and sink.exists(spark):
                newest.extend(r[0] for r in sink.rows(spark).agg(F.max("batch_id")).collect() if r[0] is not None)
            newest.extend(r[0] for r in counts.agg(F.max("batch_id")).collect() if r[0] is not None)
            if newest:
                newest[:] = [max(newest)]
                sink.keep = f"batch_id > {newest[0] - keep_hours * 3600 // Wd.WORD_BATCH_SECONDS}"
                sink.write(counts.where(sink.keep), epoch)
                if (epoch + 1) % sink.merge == 0:
                    sink.expire(spark, epoch)
        finally:
            counts.unpersist()

    return Job(start(lines.writeStream.foreachBatch(write_kept if keep_hours else write), checkpoint, trigger), sink)


def kafka_lines(records: DataFrame) -> DataFrame:
    """Kafka text records as ``value, ts`` lines; null values give no line."""
    return records.where(F.col("value").isNotNull()).select(
        decode_utf8("value").alias("value"), F.col("timestamp").alias("ts"), *RECORD_ID
    )


def kafka_word_count_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "word_counts_live",
    topics: list[str] | None = None, trigger: dict | None = None,
    repeats_within: str | None = None, keep_hours: int | None = None,
) -> Job:
    """Word counts of Kafka text lines of the listed topics, per 5-second batch (see :func:`word_count_job`)."""
    if topics is not None:
        records = records.where(F.col("topic").isin(topics))
    lines = kafka_lines(distinct_arrivals(records, repeats_within))
    return word_count_job(lines, table_dir, checkpoint, view, trigger, keep_hours)


def word_totals_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "word_totals_live",
    trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Each word's total over all Kafka text lines, kept in a live table."""
    sink = EpochTable(table_dir, view, keys=["name"], values=["total"])

    def write(df: DataFrame, epoch: int) -> None:
        words = Wd.split_words(Wd.with_batch(df))
        sink.write(words.groupBy("name").agg(F.count(F.lit(1)).alias("total")), epoch)

    lines = kafka_lines(distinct_arrivals(records, repeats_within))
    return Job(start(lines.writeStream.foreachBatch(write), checkpoint, trigger), sink)


def append_word_counts_job(
    spark: SparkSession, records: DataFrame, table: str, run_id: int, checkpoint: str,
    trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Append per-batch word counts of Kafka lines to the existing word-count table ``table``.

    After every micro-batch the table holds one row per 5-second batch and
    name with the count so far, late records included (see
    :class:`~eddy.streaming.sinks.BatchAppender`). Rows are cast by column name
    to the table's types, and the table is refreshed so SQL sees them.
    """
    table_dir = Tb.table_location(spark, table)
    target = spark.table(table).schema

    def to_table(counts: DataFrame, *more: str) -> DataFrame:
        rows = counts.withColumn("run_id", F.lit(run_id).cast("long"))
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields], *more)

    appender = BatchAppender(table_dir, run_id, WORD_COUNT_KEYS, "count", to_table)

    def write(df: DataFrame, epoch: int) -> None:
        appender.write(_count_lines(df), epoch)
        df.sparkSession.catalog.refreshTable(table)

    lines = kafka_lines(distinct_arrivals(records, repeats_within))
    return Job(start(lines.writeStream.foreachBatch(write), checkpoint, trigger))


def restart_word_count_job(
    records: DataFrame, resume: DataFrame, table_dir: str, commit_log: str, checkpoint: str,
    run_id: int, view: str | None = "word_counts_live", trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Word counts of the records at or after each partition's resume point.

    ``resume`` holds ``topic, partition, resume_offset`` (one row per Kafka
    partition, from :func:`eddy.operators.offsets.resume_points`). After each
    micro-batch's counts are written, the offset range it covered per
    partition is added to ``commit_log`` with the commit time, the same
    shape as the offset log the resume points are read from. Ranges of a
    partition meet: each starts where the run's last one ended, and the first
    at the resume point. Several runs can share one log.
    """
    sink = word_count_table(table_dir, view)
    log = EpochTable(commit_log)
    pending = distinct_arrivals(O.after_resume(records, resume), repeats_within)

    def write(df: DataFrame, epoch: int) -> None:
        spark, df = df.sparkSession, df.persist()
        try:
            sink.write(_count_lines(kafka_lines(df)), epoch)
            ends = resume.select("topic", "partition", F.col("resume_offset").alias("start_offset"))
            if log.exists(spark):
                done = spark.read.schema(COMMIT_SCHEMA).parquet(commit_log).where(
                    (F.col("run_id") == run_id) & (F.col("batch_id") < int(epoch)))
                ends = ends.union(done.select("topic", "partition", "end_offset"))
            ends = ends.groupBy("topic", "partition").agg(F.max("start_offset").alias("start_offset"))
            reached = df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
            # Computed before the write, which replaces this micro-batch's part of the log.
            ranges = reached.join(F.broadcast(ends), ["topic", "partition"]).where("end_offset > start_offset").collect()
            if ranges:
                rows = [(r["topic"], r["partition"], r["start_offset"], r["end_offset"]) for r in ranges]
                (
                    spark.createDataFrame(rows, "topic string, partition int, start_offset long, end_offset long")
                    .select("*", F.current_timestamp().alias("commit_time"),
                            F.lit(run_id).cast("long").alias("run_id"), F.lit(int(epoch)).cast("long").alias("batch_id"))
                    .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy("run_id", "batch_id").parquet(commit_log)
                )
        finally:
            df.unpersist()

    return Job(start(pending.writeStream.foreachBatch(write), checkpoint, trigger), sink)


COMMIT_SCHEMA = ("topic string, partition int, start_offset long, end_offset long, commit_time timestamp, "
                 "run_id long, batch_id long")


# ------------------------------------------------------------- topic-a windows

def topic_a(records: DataFrame, wanted: str = "a", fields: tuple[str, ...] = ("messageType",)) -> DataFrame:
    """Accepted messages whose JSON topic equals ``wanted`` ignoring case, with ``sec``."""
    msgs = records.select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "timestamp", "value",
    )
    parsed = parse_messages(msgs, text_fields=("topic", *fields), int_fields=())
    return (
        parsed.where(F.col("topic").isNotNull() & (F.lower("topic") == F.lower(F.lit(wanted))))
        .select("src_topic", "src_partition", "src_offset", "timestamp", *fields)
        .withColumn("sec", epoch_seconds("timestamp"))
    )


def parse_batch(df: DataFrame, text_fields: tuple[str, ...], int_fields: tuple[str, ...] = ()) -> DataFrame:
    """One micro-batch's records parsed once, accepted or not, and cached.

    ``src_topic, src_partition, src_offset, timestamp, value, *fields, accepted``.
    The quarantine and the counts both read this cached result, so each
    message is parsed once per micro-batch.
    """
    msgs = df.select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "timestamp", "value",
    )
    return parse_messages(msgs, text_fields=text_fields, int_fields=int_fields, keep_rejected=True).persist()


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of a parsed batch; the reason is worked out for rejected rows only."""
    bad = parsed.where(~F.col("accepted")).select("src_topic", "src_partition", "src_offset", "value")
    return with_reject_reason(bad).select(
        "src_topic", "src_partition", "src_offset", F.col("value").alias("raw"), "reason"
    )


HEARTBEAT = "_heartbeat"


def with_heartbeats(records: DataFrame, rows_per_second: int = 1) -> DataFrame:
    """Add wall-clock heartbeat rows to a stream of Kafka records.

    Heartbeats come from Spark's ``rate`` source and carry only a time; the
    boolean column ``_heartbeat`` marks them. They let window totals report
    0 for windows in which nothing arrived, while the input is idle. The
    ``rate`` source runs on processing-time triggers only, so a replay of
    stored records (``availableNow``) goes without.
    """
    beats = (
        records.sparkSession.readStream.format("rate")
        .option("rowsPerSecond", str(rows_per_second))
        .load()
        .select(
            F.lit(None).cast("binary").alias("key"),
            F.lit(None).cast("binary").alias("value"),
            F.lit(None).cast("string").alias("topic"),
            F.lit(-1).cast("int").alias("partition"),
            F.col("value").cast("long").alias("offset"),
            F.col("timestamp"),
            F.lit(-1).cast("int").alias("timestampType"),
            F.lit(True).alias(HEARTBEAT),
        )
    )
    return records.withColumn(HEARTBEAT, F.lit(False)).unionByName(beats)


def window_counts_table(path: str, view: str | None) -> EpochTable:
    # A micro-batch without rows is stored too: finding out would take a job of its own.
    return EpochTable(path, view, keys=["spec", "kind", "window_end_s", "messageType"], values=["n"], skip_empty=False)


def window_counts(messages: DataFrame, specs, beats: DataFrame | None = None) -> DataFrame:
    """``spec, kind, window_end_s, messageType, n``: counts by type and in total, in one aggregation.

    ``beats`` are seconds (``sec``) whose windows get a total even if empty.
    """
    kinds = F.explode(F.array(F.lit("type"), F.lit("total"))).alias("kind")
    counts = W.counts_per_second(messages, keys=("messageType",)).select("sec", "messageType", "n", kinds)
    counts = counts.withColumn("messageType", F.expr("if(kind = 'type', messageType, null)"))
    if beats is not None:
        counts = counts.unionByName(beats.selectExpr("sec", "cast(null as string) as messageType", "0L as n", "'total' as kind"))
    return W.expand_to_windows(counts, specs, keys=("kind", "messageType")).select(
        "spec", "kind", "window_end_s", "messageType", "n")


class WindowReport:
    """Stores the report lines of each window once, when the window closes.

    A window of a spec is closed once its end lies at least one window length
    plus ``delay_s`` behind the newest window end seen for that spec. Lines
    are stored under the micro-batch that closed their window, so a replay
    writes the same lines again. A window still open when the input stops is
    never reported.

    Per spec, the report remembers the newest window end, the first non-empty
    one and the last one reported. After a restart it reads them back from the
    stored counts and lines.
    """

    def __init__(self, path: str, counts: EpochTable, specs, delay_s: int = 0) -> None:
        self.lines = EpochTable(path, skip_empty=False)
        self.counts = counts
        self.specs = specs
        self.delay_s = delay_s
        self.newest: dict[str, int] = {}
        self.first: dict[str, int] = {}
        self.reported: dict[str, int] | None = None

    def watch(self, rows: DataFrame) -> tuple[DataFrame, Observation]:
        """``rows`` with an observation of their window ends, taken while they are written."""
        seen = Observation()
        ends = [F.expr(f"{how}(if(spec = '{s.name}' and kind = 'total' and n > 0, window_end_s, null))").alias(f"{how}_{s.name}")
                for s in self.specs for how in ("min", "max")]
        return rows.observe(seen, *ends), seen

    def _recall(self, spark: SparkSession, epoch: int) -> None:
        """Read back where earlier runs stopped before micro-batch ``epoch``."""
        self.reported = {}
        busy = self.counts.rows(spark).where("kind = 'total' and n > 0").groupBy("spec")
        for r in busy.agg(F.min("window_end_s").alias("lo"), F.max("window_end_s").alias("hi")).collect():
            self.first[r["spec"]], self.newest[r["spec"]] = r["lo"], r["hi"]
        if self.lines.exists(spark):
            done = self.lines.rows(spark).where(F.col("epoch") < epoch).groupBy("spec").agg(F.max("window_end_s").alias("hi"))
            self.reported = {r["spec"]: r["hi"] for r in done.collect()}

    def write(self, spark: SparkSession, seen: dict[str, int | None], epoch: int) -> None:
        """Store the lines of the windows that closed with micro-batch ``epoch``, whose counts are stored."""
        if self.reported is None:
            self._recall(spark, int(epoch))
        closed = []
        for spec in self.specs:
            name = spec.name
            if seen[f"max_{name}"] is not None:
                self.newest[name] = max(self.newest.get(name, seen[f"max_{name}"]), seen[f"max_{name}"])
                self.first[name] = min(self.first.get(name, seen[f"min_{name}"]), seen[f"min_{name}"])
            if name not in self.newest:
                continue
            hi = (self.newest[name] - spec.length - self.delay_s) // spec.slide * spec.slide
            lo = self.reported[name] + spec.slide if name in self.reported else self.first[name]
            if hi >= lo:
                closed.append((name, lo, hi, spec.slide))
                self.reported[name] = hi
        if closed:
            start, stop = min(c[1] for c in closed), max(c[2] for c in closed) + 1
            own = ", ".join(f"if(id between {lo} and {hi} and id % {slide} = 0, '{name}', null)" for name, lo, hi, slide in closed)
            grid = spark.range(start, stop, numPartitions=1 + (stop - start) // 100_000).selectExpr(
                f"explode(array_compact(array({own}))) as spec", "'total' as kind", "id as window_end_s",
                "cast(null as string) as messageType", "0L as n")
            stored = self.counts.rows(spark).where(
                " or ".join(f"spec = '{name}' and window_end_s between {lo} and {hi}" for name, lo, hi, _ in closed)).drop("epoch")
            counts = stored.unionByName(grid).groupBy("spec", "kind", "window_end_s", "messageType").agg(F.sum("n").alias("n"))
            self.lines.write(W.labelled_lines(counts), epoch)


def window_messages(records: DataFrame, quarantine: bool) -> DataFrame:
    """What the window job takes from a stream of records, parsed as part of the stream.

    Topic-a messages (``messageType``, ``sec``) and heartbeats; with
    ``quarantine`` also the rejected records, with their Kafka ids, ``value``
    and ``reason``. Defined once on the stream, this costs no planning of
    Python expressions in each micro-batch.
    """
    if HEARTBEAT not in records.columns:
        records = records.withColumn(HEARTBEAT, F.lit(False))
    ids = [F.col(c).alias(f"src_{c}") for c in RECORD_ID]
    msgs = records.select(*ids, "value", HEARTBEAT, epoch_seconds("timestamp").alias("sec"))
    parsed = parse_messages(msgs, text_fields=("topic", "messageType"), int_fields=(), keep_rejected=True)
    parsed = parsed.withColumn("topic_a", F.expr(f"accepted and coalesce(lower(topic) = 'a', false) and not {HEARTBEAT}"))
    if not quarantine:
        return parsed.where(f"topic_a or {HEARTBEAT}").select("topic_a", HEARTBEAT, "messageType", "sec")
    return with_columns_once(parsed, reason=F.when(~F.col("accepted") & ~F.col(HEARTBEAT), reject_reason("value"))).where(
        f"topic_a or {HEARTBEAT} or reason is not null").select(
        "topic_a", HEARTBEAT, "messageType", "sec", "src_topic", "src_partition", "src_offset",
        F.expr("if(reason is null, null, value)").alias("raw"), "reason")


def topic_a_window_job(
    records: DataFrame, table_dir: str, quarantine_dir: str | None, checkpoint: str,
    specs=W.REPORT_SPECS, view: str | None = "topic_a_windows", trigger: dict | None = None,
    heartbeat_rows_per_second: int | None = None, report_dir: str | None = None,
    report_delay_s: int = 0,
    repeats_within: str | None = None,
) -> Job:
    """Topic-a totals and by-type counts for each window size, per micro-batch.

    Each micro-batch adds its per-window counts (kind ``type`` per message
    type, kind ``total`` per window); readers sum them, so a record arriving
    late still lands in its own windows. Rejected values go to the quarantine
    with their Kafka ids. With ``heartbeat_rows_per_second`` (processing-time
    triggers only), heartbeat rows add 0 totals for the windows around the
    current time, so idle windows are reported as 0 while nothing arrives.
    With ``report_dir``, the labelled report lines of each window are stored
    once the window closes (see :class:`WindowReport`).
    """
    sink = window_counts_table(table_dir, view)
    report = WindowReport(report_dir, sink, specs, report_delay_s) if report_dir else None

    quarantine = EpochTable(quarantine_dir) if quarantine_dir else None

    def write(df: DataFrame, epoch: int) -> None:
        if quarantine is not None:
            df = df.persist()
        try:
            beats = df.where(HEARTBEAT).select("sec") if heartbeat_rows_per_second else None
            rows = window_counts(df.where("topic_a"), specs, beats)
            if report is None:
                sink.write(rows, epoch)
            else:
                rows, seen = report.watch(rows)
                sink.write(rows, epoch)
                report.write(df.sparkSession, seen.get, epoch)
            if quarantine is not None:
                rejected = df.where("reason is not null").select("src_topic", "src_partition", "src_offset", "raw", "reason")
                quarantine.write(rejected, epoch)
        finally:
            df.unpersist()

    stream = distinct_arrivals(records, repeats_within)
    if heartbeat_rows_per_second:
        stream = with_heartbeats(stream, heartbeat_rows_per_second)
    stream = window_messages(stream, quarantine is not None)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), sink)


def watermarked_window_job(
    records: DataFrame, out_dir: str, checkpoint: str, spec: W.WindowSpec = W.ONE_MINUTE,
    delay: str = "2 minutes", trigger: dict | None = None,
) -> Job:
    """Topic-a by-type counts that emit each window once, when the watermark closes it.

    Records later than ``delay`` behind the largest time seen are dropped.
    State holds only open windows, and the Parquet file sink commits each
    window exactly once; windows still open when the input ends stay
    unreported until later input moves the watermark past them.
    """
    msgs = records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_ID)
    window = F.window("timestamp", f"{spec.length} seconds", f"{spec.slide} seconds")
    counts = (
        topic_a(msgs.select(*RECORD_ID, "timestamp", "value"))
        .groupBy(window.alias("w"), "messageType")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit(spec.name).alias("spec"),
            epoch_seconds(F.col("w.end")).alias("window_end_s"),
            "messageType",
            "n",
        )
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return Job(start(writer, checkpoint, trigger))


# -------------------------------------------------------------- archive of messages

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("window_end_s", T.LongType()),
        T.StructField("src_topic", T.StringType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("messageId", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("brokerId", T.StringType()),
        T.StructField("orderId", T.StringType()),
        T.StructField("messageType", T.StringType()),
        T.StructField("epoch", T.LongType()),
    ]
)


ARCHIVE_TEXT_FIELDS = ("messageId", "topic", "brokerId", "orderId", "messageType")


def archive_rows(parsed: DataFrame, seconds: int = 5) -> DataFrame:
    """Accepted, parsed messages with Kafka ids, time, ``window_end_s`` and fields as text."""
    return parsed.select(
        ((bucket("timestamp", seconds) + 1) * seconds).alias("window_end_s"),
        "src_topic", "src_partition", "src_offset", "timestamp", *ARCHIVE_TEXT_FIELDS,
    )


def message_archive_job(
    spark: SparkSession, records: DataFrame, archive_dir: str, table: str, checkpoint: str,
    quarantine_dir: str | None = None, trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Append accepted messages to a Parquet archive each micro-batch, with a table over it.

    Run with a 5-second trigger, each micro-batch is a 5-second window of
    arrivals; an empty one writes nothing. The catalog table is created over
    the archive folder if missing, and its partitions are recovered after
    every write so SQL sees the new rows.
    """
    sink = EpochTable(archive_dir)
    Tb.register_partitioned_table(spark, table, archive_dir, ARCHIVE_SCHEMA, "epoch")

    def write(df: DataFrame, epoch: int) -> None:
        parsed = parse_batch(df, ARCHIVE_TEXT_FIELDS)
        try:
            if quarantine_dir:
                EpochTable(quarantine_dir).write(rejected_rows(parsed), epoch)
            if sink.write(archive_rows(parsed.where("accepted")), epoch):
                df.sparkSession.catalog.recoverPartitions(table)
                df.sparkSession.catalog.refreshTable(table)
        finally:
            parsed.unpersist()

    stream = distinct_arrivals(records, repeats_within)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), sink)


def archive_window_job(
    archived: DataFrame, archive_dir: str, table_dir: str, checkpoint: str, spec: W.WindowSpec,
    view: str | None = None, trigger: dict | None = None,
) -> Job:
    """By-type topic-a counts of one window size, read from the message archive as a stream.

    The stream tells which of the archive's micro-batches are new or were
    written again; those are counted whole from ``archive_dir``, each replacing
    its own earlier counts. So a replayed archive micro-batch, whose files
    have new names, is not counted twice.
    """
    sink = EpochTable(table_dir, view, keys=["spec", "window_end_s", "messageType"], values=["n"])

    def write(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        for part in sorted(r["epoch"] for r in df.select("epoch").distinct().collect()):
            whole = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir).where(F.col("epoch") == part)
            a = whole.where(F.col("topic").isNotNull() & (F.lower("topic") == F.lit("a")))
            per_second = W.counts_per_second(
                a.withColumn("sec", epoch_seconds("timestamp")), keys=("messageType",)
            )
            sink.write(W.expand_to_windows(per_second, [spec], keys=("messageType",)), part)

    return Job(start(archived.writeStream.foreachBatch(write), checkpoint, trigger), sink)


def window_sql_group_count_job(
    records: DataFrame, table_dir: str, checkpoint: str, field: str = "topic",
    view_name: str = "windowed", trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Per micro-batch, expose the accepted messages as a SQL view and count by window and field.

    The count is answered in SQL over the view; empty micro-batches are
    skipped. Readers sum the stored counts per window and field value and
    keep only window and count.
    """
    sink = EpochTable(
        table_dir, None, keys=["window_end_s", "value"], values=["n"],
        project=lambda df: df.select("window_end_s", "n"),
    )

    def write(df: DataFrame, epoch: int) -> None:
        msgs = df.select(F.col("timestamp").alias("_ts"), F.col("value").alias("_raw"))
        parsed = (
            parse_messages(msgs, value="_raw", text_fields=(field,), int_fields=())
            .select((epoch_seconds("_ts") + 1).alias("window_end_s"), F.col(field).alias("value"))
            .persist()
        )
        try:
            if parsed.isEmpty():
                return
            parsed.createOrReplaceTempView(view_name)
            counted = df.sparkSession.sql(
                f"SELECT window_end_s, value, COUNT(*) AS n FROM {view_name} GROUP BY window_end_s, value"
            )
            sink.write(counted, epoch)
        finally:
            parsed.unpersist()

    stream = distinct_arrivals(records, repeats_within)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), sink)
