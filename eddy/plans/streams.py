"""The streaming jobs run over landed records, as queries returning their final table.

Each function streams a stored table (the landed copy standing in for the
socket or the Kafka topics) from the folder ``root`` with an ``availableNow``
trigger, so the job processes everything present and stops, then returns
what its sink holds. Checkpoints, tables and views live in a fresh folder
under the session's checkpoint root. The same job builders in
:mod:`eddy.streaming.jobs` run unchanged against live sources.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import offsets as O
from eddy.operators import tables as Tb
from eddy.operators import windows as W
from eddy.session import run_dir, stream_partitions
from eddy.sources.kafka import KAFKA_SCHEMA, landed_records, parse_topics
from eddy.sources.socket import SOCKET_SCHEMA
from eddy.sources.tables import read_table, stream_table, table_bytes
from eddy.streaming import jobs as J
from eddy.streaming import orders, phrases

ORDER_MSGS = "order_msgs"
LINE_MSGS = "line_msgs"
SOCKET_LINES = "socket_lines"
OFFSET_COMMITS = "offset_commits"


# Stored bytes of the input for each partition of streaming state. Rows take about five times as much in a shuffle.
STATE_BYTES = 16 << 20


def _stream_sized(table: str):
    """Run a replay of ``table`` with streaming state partitions sized to the cluster's cores and the
    table (see :func:`eddy.session.stream_partitions`): all records arrive in one micro-batch."""

    def sized(fn):
        @functools.wraps(fn)
        def run(spark: SparkSession, root: str, *args, **kwargs):
            with stream_partitions(spark, max(spark.sparkContext.defaultParallelism, -(-table_bytes(spark, root, table) // STATE_BYTES))):
                return fn(spark, root, *args, **kwargs)

        return run

    return sized


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, ORDER_MSGS, KAFKA_SCHEMA)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, LINE_MSGS, KAFKA_SCHEMA)


def _view(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@_stream_sized(SOCKET_LINES)
def source_socket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every received line, streamed into a Parquet table and read back unchanged."""
    base = run_dir(spark, "source_socket_lines")
    lines = stream_table(spark, root, SOCKET_LINES, SOCKET_SCHEMA)
    writer = lines.writeStream.format("parquet").option("path", f"{base}/lines")
    J.Job(J.start(writer, f"{base}/checkpoint")).run_to_end()
    return spark.read.parquet(f"{base}/lines")


@_stream_sized(ORDER_MSGS)
def source_kafka_topics(spark: SparkSession, root: str, topics: str | None = None) -> DataFrame:
    """The records of the listed topics, each Kafka record once, streamed and read back."""
    base = run_dir(spark, "source_kafka_topics")
    records = _orders(spark, root)
    names = parse_topics(topics)
    if names is not None:
        records = records.where(F.col("topic").isin(names))
    writer = J.distinct_arrivals(records, J.EVER).writeStream.format("parquet").option("path", f"{base}/records")
    J.Job(J.start(writer, f"{base}/checkpoint")).run_to_end()
    return spark.read.parquet(f"{base}/records")


@_stream_sized(SOCKET_LINES)
def socket_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch word counts of the received lines, from the live table the job keeps."""
    base = run_dir(spark, "socket_word_count_job")
    lines = stream_table(spark, root, SOCKET_LINES, SOCKET_SCHEMA)
    view = _view("socket_word_counts")
    J.word_count_job(lines, f"{base}/table", f"{base}/checkpoint", view).run_to_end()
    return spark.table(f"global_temp.{view}").select("batch_id", "batch_time", "name", "count")


@_stream_sized(LINE_MSGS)
def kafka_word_count_job(spark: SparkSession, root: str, topics: str = "test,lines") -> DataFrame:
    """Per-batch word counts of the Kafka text lines of ``topics``, from the live table."""
    base = run_dir(spark, "kafka_word_count_job")
    view = _view("kafka_word_counts")
    J.kafka_word_count_job(
        _lines(spark, root), f"{base}/table", f"{base}/checkpoint", view, parse_topics(topics),
        repeats_within=J.EVER,
    ).run_to_end()
    return spark.table(f"global_temp.{view}").select("batch_id", "batch_time", "name", "count")


@_stream_sized(LINE_MSGS)
def live_word_retention_job(spark: SparkSession, root: str, keep_hours: int = 24) -> DataFrame:
    """Word counts of the last ``keep_hours`` before the newest batch, from a live table that forgets older ones."""
    base = run_dir(spark, "live_word_retention_job")
    view = _view("kept_word_counts")
    J.kafka_word_count_job(
        _lines(spark, root), f"{base}/table", f"{base}/checkpoint", view, repeats_within=J.EVER, keep_hours=keep_hours,
    ).run_to_end()
    return spark.table(f"global_temp.{view}").select("batch_id", "batch_time", "name", "count")


@_stream_sized(LINE_MSGS)
def kafka_word_count_parquet_job(
    spark: SparkSession, root: str, table_dir: str, run_id: int = 3, table: str | None = None
) -> DataFrame:
    """The existing word-count table in ``table_dir`` after a new run appended its counts.

    The folder is registered as a catalog table (explicit schema), the Kafka
    text lines of ``root`` are counted per 5-second batch by run ``run_id``,
    and each micro-batch is appended once; the table is returned read back.
    """
    base = run_dir(spark, "kafka_word_count_parquet_job")
    t = table or f"word_counts_{uuid.uuid4().hex[:8]}"
    Tb.register_table(spark, t, table_dir, Tb.WORD_TABLE_SCHEMA)
    J.append_word_counts_job(
        spark, _lines(spark, root), t, run_id, f"{base}/checkpoint", repeats_within=J.EVER
    ).run_to_end()
    return Tb.refresh(spark, t)


def _topic_a_windows(spark: SparkSession, root: str, specs, name: str, full: bool = False) -> DataFrame:
    """Stored window counts; with ``full``, rejected values and the report lines of closed windows are stored too."""
    base = run_dir(spark, name)
    job = J.topic_a_window_job(
        _orders(spark, root), f"{base}/windows", f"{base}/quarantine" if full else None, f"{base}/checkpoint",
        specs=specs, view=_view("topic_a_windows"), repeats_within=J.EVER, report_dir=f"{base}/report" if full else None,
    ).run_to_end()
    return job.sink.result(spark)


@_stream_sized(ORDER_MSGS)
def topic_a_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Totals (zero-filled) and by-type counts of topic-a messages for the three window sizes."""
    counts = _topic_a_windows(spark, root, W.REPORT_SPECS, "topic_a_window_job", full=True)
    totals = W.fill_window_totals(spark, counts.where(F.col("kind") == "total"))
    return counts.where(F.col("kind") == "type").select(
        "spec", "kind", "window_end_s", "messageType", "n"
    ).unionByName(
        totals.select(
            "spec", F.lit("total").alias("kind"), "window_end_s",
            F.lit(None).cast("string").alias("messageType"), "n",
        )
    )


@_stream_sized(ORDER_MSGS)
def stream_topic_a_last_minute(spark: SparkSession, root: str) -> DataFrame:
    """Topic-a counts by type over the last minute, every 10 seconds, kept current by a stream."""
    counts = _topic_a_windows(spark, root, [W.ONE_MINUTE], "stream_topic_a_last_minute")
    return counts.where(F.col("kind") == "type").select("window_end_s", "messageType", "n")


@_stream_sized(ORDER_MSGS)
def stream_window_totals_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Topic-a totals per window for the three sizes, streamed, with 0 for empty windows."""
    counts = _topic_a_windows(spark, root, W.REPORT_SPECS, "stream_window_totals_zero_fill")
    return W.fill_window_totals(spark, counts.where(F.col("kind") == "total"))


@_stream_sized(ORDER_MSGS)
def stream_window_counts_watermark(spark: SparkSession, root: str, delay: str = "2 minutes") -> DataFrame:
    """Topic-a counts by type for the three window sizes, each window emitted once when it closes.

    One streaming query per window size (a streaming query holds one
    windowed aggregation); records later than ``delay`` behind the newest
    time seen are dropped, and windows still open when the input ends are
    not reported.
    """
    base = run_dir(spark, "stream_window_counts_watermark")
    out = None
    for spec in W.REPORT_SPECS:
        # Each file sink keeps its own commit log, so each size has its own folder.
        folder = f"{base}/windows_{spec.name}"
        J.watermarked_window_job(
            _orders(spark, root), folder, f"{base}/checkpoint_{spec.name}", spec=spec, delay=delay
        ).run_to_end()
        part = spark.read.parquet(folder)
        out = part if out is None else out.unionByName(part)
    return out


@_stream_sized(LINE_MSGS)
def stream_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each word's total over all Kafka text lines, kept in a live table by a stream."""
    base = run_dir(spark, "stream_word_totals")
    view = _view("word_totals")
    J.word_totals_job(
        _lines(spark, root), f"{base}/table", f"{base}/checkpoint", view, repeats_within=J.EVER
    ).run_to_end()
    return spark.table(f"global_temp.{view}").select("name", "total")


@_stream_sized(ORDER_MSGS)
def message_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """All accepted messages, archived by the stream and read back through the catalog table."""
    base = run_dir(spark, "message_archive_job")
    table = f"message_archive_{uuid.uuid4().hex[:8]}"
    J.message_archive_job(
        spark, _orders(spark, root), f"{base}/archive", table, f"{base}/checkpoint",
        quarantine_dir=f"{base}/quarantine", repeats_within=J.EVER,
    ).run_to_end()
    return spark.table(table).select(
        "window_end_s", "src_topic", "src_partition", "src_offset",
        "messageId", "topic", "brokerId", "orderId", "messageType",
    )


@_stream_sized(ORDER_MSGS)
def windows_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """By-type counts of the three window sizes, each computed by a stream over the archive."""
    base = run_dir(spark, "windows_from_archive")
    table = f"message_archive_{uuid.uuid4().hex[:8]}"
    J.message_archive_job(
        spark, _orders(spark, root), f"{base}/archive", table, f"{base}/archive_checkpoint",
        repeats_within=J.EVER,
    ).run_to_end()
    results = []
    for spec in W.REPORT_SPECS:
        archived = spark.readStream.schema(J.ARCHIVE_SCHEMA).parquet(f"{base}/archive")
        job = J.archive_window_job(
            archived, f"{base}/archive", f"{base}/windows_{spec.name}", f"{base}/checkpoint_{spec.name}", spec
        ).run_to_end()
        results.append(job.sink.result(spark))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("spec", "window_end_s", "messageType", "n")


@_stream_sized(ORDER_MSGS)
def window_sql_group_count_job(spark: SparkSession, root: str, field: str = "topic") -> DataFrame:
    """Per one-second window, counts of accepted messages grouped by ``field``, answered in SQL."""
    base = run_dir(spark, "window_sql_group_count_job")
    job = J.window_sql_group_count_job(
        _orders(spark, root), f"{base}/counts", f"{base}/checkpoint", field=field,
        view_name=_view("windowed"), repeats_within=J.EVER,
    ).run_to_end()
    return job.sink.result(spark)


@_stream_sized(LINE_MSGS)
def word_count_restart_job(spark: SparkSession, root: str, run_id: int = 3) -> DataFrame:
    """Word counts after a restart: each partition resumes after its last committed batch."""
    base = run_dir(spark, "word_count_restart_job")
    first = O.partition_first_offsets(landed_records(spark, root, LINE_MSGS))
    resume = O.resume_points(read_table(spark, root, OFFSET_COMMITS), first)
    view = _view("restart_word_counts")
    J.restart_word_count_job(
        _lines(spark, root), resume, f"{base}/table", f"{base}/commits", f"{base}/checkpoint",
        run_id, view, repeats_within=J.EVER,
    ).run_to_end()
    return spark.table(f"global_temp.{view}").select("batch_id", "batch_time", "name", "count")


@_stream_sized(ORDER_MSGS)
def order_state_job(spark: SparkSession, root: str) -> DataFrame:
    """One current row per order of the topic-a messages, kept by a stream."""
    base = run_dir(spark, "order_state_job")
    job = orders.order_state_job(_orders(spark, root), f"{base}/table", f"{base}/checkpoint", None, repeats_within=J.EVER)
    return job.run_to_end().sink.result(spark)


@_stream_sized(ORDER_MSGS)
def order_topics_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every topic-b message with the latest topic-a message of its order, kept by a stream."""
    base = run_dir(spark, "order_topics_join_job")
    job = orders.order_topics_join_job(
        _orders(spark, root), f"{base}/table", f"{base}/checkpoint", None, repeats_within=J.EVER)
    return job.run_to_end().sink.result(spark)


def _order_report(spark: SparkSession, root: str, job, name: str, **options) -> DataFrame:
    base = run_dir(spark, name)
    run = job(_orders(spark, root), f"{base}/table", f"{base}/checkpoint", None, repeats_within=J.EVER, **options)
    return run.run_to_end().sink.result(spark)


@_stream_sized(ORDER_MSGS)
def stalled_orders_job(spark: SparkSession, root: str, pause_seconds: int = 1800) -> DataFrame:
    """Orders that went silent for over ``pause_seconds`` before they were deleted."""
    return _order_report(spark, root, orders.stalled_orders_job, "stalled_orders_job", pause_seconds=pause_seconds)


@_stream_sized(ORDER_MSGS)
def active_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Different orders of the last hour and the last 24 hours, at every full hour."""
    return _order_report(spark, root, orders.active_orders_job, "active_orders_job")


@_stream_sized(ORDER_MSGS)
def order_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages that their order's life cycle doesn't allow where they stand."""
    return _order_report(spark, root, orders.order_lifecycle_job, "order_lifecycle_job")


@_stream_sized(ORDER_MSGS)
def order_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every state each order has had and the time it held."""
    return _order_report(spark, root, orders.order_history_job, "order_history_job")


@_stream_sized(LINE_MSGS)
def phrase_search_job(spark: SparkSession, root: str) -> DataFrame:
    """How many Kafka text lines contain each received line as a phrase, answered from the index a stream keeps."""
    base = run_dir(spark, "phrase_search_job")
    job = phrases.phrase_index_job(_lines(spark, root), f"{base}/index", f"{base}/checkpoint", None, repeats_within=J.EVER)
    return phrases.search(job.run_to_end().sink.result(spark), read_table(spark, root, SOCKET_LINES).select("value"))
