"""Queries over landed order messages (table ``order_msgs``).

Every query counts a Kafka record once, however often the landing repeated
it. Parsing and filtering run before the de-duplication, so the shuffle that
removes repeats carries only the record id and the few parsed fields a query
needs, never the raw message bytes. Copies of a record are identical, so
parsing each copy gives the same answer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.json import (
    JSON_OPTIONS,
    accepted_message,
    parse_messages,
    utf8_text,
    with_json_object,
    with_reject_reason,
)
from eddy.functions.text import bucket, bucket_start, epoch_seconds
from eddy.operators import windows as W
from eddy.session import materialize, run_dir
from eddy.sources.kafka import RECORD_ID, distinct_records, landed_records, select_topics

ORDER_MSGS = "order_msgs"
SRC_ID = ["src_topic", "src_partition", "src_offset"]


def _src_ids() -> list:
    return [
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    ]


def records(spark: SparkSession, root: str, topics: str | None = None) -> DataFrame:
    """Distinct Kafka records of the listed topics (all when ``topics`` is None)."""
    return distinct_records(select_topics(landed_records(spark, root, ORDER_MSGS), topics))


def dedupe_kafka_records(spark: SparkSession, root: str) -> DataFrame:
    """Each landed Kafka record exactly once, all seven columns unchanged."""
    return records(spark, root)


def landed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed records as ``src_topic, src_partition, src_offset, timestamp, value``.

    Kafka's own ``topic`` is renamed so that the JSON field ``topic`` can take its name.
    """
    raw = landed_records(spark, root, ORDER_MSGS)
    return raw.select(*_src_ids(), "timestamp", "value")


def parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages, one row per record: source ids, timestamp and fields."""
    raw = landed_messages(spark, root)
    parsed = parse_messages(raw).select(
        *SRC_ID,
        "timestamp",
        "messageId",
        "topic",
        "brokerId",
        "orderId",
        "messageType",
    )
    return parsed.distinct()


def json_parse(spark: SparkSession, root: str) -> DataFrame:
    """The fields the jobs read from every accepted message."""
    return parsed_messages(spark, root).drop("timestamp")


def json_reject_quarantine(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every record that is not an accepted message, with its bytes and the reason.

    The rows are stored as a Parquet table in ``quarantine_dir`` (by default a
    new folder under the checkpoint root) and returned from there.
    """
    raw = landed_records(spark, root, ORDER_MSGS).select(*_src_ids(), "value")
    reasons = with_reject_reason(raw).select(*SRC_ID, F.col("value").alias("raw"), "reason")
    path = quarantine_dir or run_dir(spark, "quarantine")
    reasons.where(F.col("reason").isNotNull()).distinct().write.parquet(path)
    return spark.read.parquet(path)


def json_extract_string(spark: SparkSession, root: str, field: str = "messageType") -> DataFrame:
    """One top-level field of each accepted message as text."""
    raw = landed_messages(spark, root)
    schema = T.StructType([T.StructField(field, T.StringType())])
    got = with_json_object(raw, utf8_text("value"), schema, "_f")
    return (
        got.where(F.col("_f").isNotNull())
        .select(*SRC_ID, F.col("_f").getField(field).alias("value"))
        .distinct()
    )


def topic_matches(topic: F.Column, wanted: str) -> F.Column:
    """JSON topic equal to ``wanted`` ignoring case, with no trimming or other folding."""
    return topic.isNotNull() & (F.lower(topic) == F.lower(F.lit(wanted)))


def filter_topic_ignore_case(spark: SparkSession, root: str, wanted: str = "a") -> DataFrame:
    """Accepted messages whose JSON field ``topic`` equals ``wanted`` ignoring case."""
    parsed = parse_messages(landed_messages(spark, root), text_fields=("topic",), int_fields=())
    return (
        parsed.where(topic_matches(F.col("topic"), wanted))
        .select(*SRC_ID, "topic")
        .distinct()
    )


def topic_messages(
    spark: SparkSession, root: str, wanted: str = "a", fields: tuple[str, ...] = ("messageType",)
) -> DataFrame:
    """Distinct accepted messages of one JSON topic: ``src ids, timestamp, sec, *fields``.

    The filter runs on each landed row before the de-duplication, so only
    matching records, reduced to a few columns, reach the shuffle. Copies of
    a record are identical, so ``distinct`` over these columns keeps one row
    per record with a hash aggregation.
    """
    parsed = parse_messages(landed_messages(spark, root), text_fields=("topic", *fields), int_fields=())
    return (
        parsed.where(topic_matches(F.col("topic"), wanted))
        .select(*SRC_ID, "timestamp", *fields)
        .distinct()
        .withColumn("sec", epoch_seconds("timestamp"))
    )


def _type_counts_per_second(spark: SparkSession, root: str) -> DataFrame:
    return W.counts_per_second(topic_messages(spark, root), keys=("messageType",))


def _by_type(spark: SparkSession, root: str, specs) -> DataFrame:
    per_second = _type_counts_per_second(spark, root)
    return W.expand_to_windows(per_second, specs, keys=("messageType",))


def multi_window_fanout(spark: SparkSession, root: str) -> DataFrame:
    """By-type counts of all three window sizes, derived from one parse and filter."""
    return _by_type(spark, root, W.REPORT_SPECS).select("spec", "window_end_s", "messageType", "n")


def window_tumbling_1s(spark: SparkSession, root: str) -> DataFrame:
    """Topic-a messages by type in each one-second window."""
    return _by_type(spark, root, [W.ONE_SECOND]).select("window_end_s", "messageType", "n")


def window_sliding_10s_5s(spark: SparkSession, root: str) -> DataFrame:
    """Topic-a messages by type over the last 10 seconds, every 5 seconds."""
    return _by_type(spark, root, [W.TEN_SECONDS]).select("window_end_s", "messageType", "n")


def window_sliding_60s_10s(spark: SparkSession, root: str) -> DataFrame:
    """Topic-a messages by type over the last minute, every 10 seconds."""
    return _by_type(spark, root, [W.ONE_MINUTE]).select("window_end_s", "messageType", "n")


def _window_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(zero-filled totals, by-type counts) for the three report windows."""
    per_second = materialize(_type_counts_per_second(spark, root))
    lo, hi = W.second_range(per_second)
    by_type = W.expand_to_windows(per_second, W.REPORT_SPECS, keys=("messageType",))
    seconds = per_second.groupBy("sec").agg(F.sum("n").alias("n"))
    totals = W.zero_filled_totals(spark, seconds, W.REPORT_SPECS, lo, hi)
    return totals, by_type


def window_total_count(spark: SparkSession, root: str) -> DataFrame:
    """Topic-a totals for every window of the three sizes, 0 for empty windows."""
    totals, _ = _window_tables(spark, root)
    return totals.select("spec", "window_end_s", "n")


def topic_a_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals (kind ``total``) and by-type counts (kind ``type``) of the three windows."""
    totals, by_type = _window_tables(spark, root)
    return totals.select(
        "spec", F.lit("total").alias("kind"), "window_end_s",
        F.lit(None).cast("string").alias("messageType"), "n",
    ).unionByName(
        by_type.select("spec", F.lit("type").alias("kind"), "window_end_s", "messageType", "n")
    )


def window_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The labelled report lines of every window of the three sizes."""
    totals, by_type = _window_tables(spark, root)
    return W.report_lines(totals, by_type)


def window_first_row(spark: SparkSession, root: str) -> DataFrame:
    """The first accepted message of each one-second window.

    ``min`` over a struct ordered (time, topic, partition, offset) picks the
    first record and is combined map-side; repeated copies cannot change a
    minimum, so no de-duplication shuffle is needed.
    """
    parsed = parse_messages(landed_messages(spark, root), text_fields=(), int_fields=("messageId",))
    first = parsed.groupBy((epoch_seconds("timestamp") + 1).alias("window_end_s")).agg(
        F.min(F.struct("timestamp", *SRC_ID, "messageId")).alias("f")
    )
    return first.select("window_end_s", *[F.col(f"f.{c}").alias(c) for c in (*SRC_ID, "messageId")])


def micro_batch_assign(spark: SparkSession, root: str, interval: int = 5) -> DataFrame:
    """The micro-batch of every record: ``floor(epoch seconds / interval)`` and its start."""
    recs = landed_records(spark, root, ORDER_MSGS).select(*RECORD_ID, "timestamp")
    return (
        recs.distinct()
        .select(*_src_ids(), bucket("timestamp", interval).alias("batch_id"))
        .withColumn("batch_time", bucket_start(F.col("batch_id"), interval))
    )


def approx_distinct_orders_per_minute(
    spark: SparkSession, root: str, precision: int = 14
) -> DataFrame:
    """Distinct order ids among topic-a messages per one-minute window, estimated by sketches.

    One sketch of ``2 ** precision`` buckets per window; small ones hold their
    ids' hashes and are exact but for collisions. Repeated records cannot
    change a distinct count, so no de-duplication is needed.
    """
    parsed = parse_messages(landed_messages(spark, root), text_fields=("topic", "orderId"), int_fields=())
    topic_a = parsed.where(topic_matches(F.col("topic"), "a"))
    minute = (bucket("timestamp", 60) + 1) * 60
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("orderId").isNotNull(), F.xxhash64("orderId")), F.lit(precision)))
    return topic_a.groupBy(minute.alias("window_end_s")).agg(
        F.coalesce(distinct, F.lit(0)).cast("double").alias("approx_orders")
    )


def approx_window_count_quantiles(
    spark: SparkSession, root: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Quantiles of the per-second topic-a counts, empty seconds counted as 0.

    The counts form a small histogram (value -> seconds with that value), so
    the exact quantile is read off its running sum; the zeros are added as
    one histogram row instead of being generated second by second.
    """
    per_second = topic_messages(spark, root, fields=()).groupBy("sec").agg(F.count(F.lit(1)).alias("n"))
    stats = per_second.agg(
        F.min("sec").alias("lo"), F.max("sec").alias("hi"), F.count(F.lit(1)).alias("busy")
    )
    zeros = stats.select(
        F.lit(0).cast("long").alias("n"), (F.col("hi") - F.col("lo") + 1 - F.col("busy")).alias("seconds")
    ).where(F.col("seconds") > 0)
    hist = (
        per_second.groupBy("n").agg(F.count(F.lit(1)).alias("seconds"))
        .unionByName(zeros)
        .groupBy("n").agg(F.sum("seconds").alias("seconds"))
    )
    # The histogram has one row per distinct per-second count, so ordering it
    # in a single window partition is cheap at any input size.
    whole = Window.partitionBy()
    running = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "n",
        F.sum("seconds").over(running).alias("upto"),
        F.sum("seconds").over(whole).alias("m"),
    ).withColumn("q", F.explode(F.array(*[F.lit(float(x)) for x in qs])))
    target = F.greatest(F.lit(1), F.ceil(F.col("q") * F.col("m")))
    picked = ranked.where(F.col("upto") >= target)
    return picked.groupBy("q").agg(F.min("n").cast("long").alias("value"))


def _as_struct_ddl(variant_schema: str) -> str:
    """A VARIANT schema (``OBJECT<...>``) as a Spark DDL type; VARIANT leaves become STRING."""
    ddl = re.sub(r"\bOBJECT<", "STRUCT<", variant_schema)
    return re.sub(r"\bVARIANT\b", "STRING", ddl)


def json_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """A table of all accepted messages with columns inferred from the messages themselves.

    Every accepted message is parsed into a VARIANT and the schemas are merged
    by ``schema_of_variant_agg``, a distributed aggregation; only the merged
    schema (one string) reaches the driver. Fields whose type differs between
    messages become text. The messages are then read with that schema. Fields
    whose names differ only in case are numbered, so that the result can be stored.
    """
    msgs = landed_messages(spark, root).select(*SRC_ID, "value").distinct().where(accepted_message("value"))
    text = utf8_text("value")
    merged = msgs.select(F.from_json(text, "variant", JSON_OPTIONS).alias("v")).agg(
        F.schema_of_variant_agg("v")
    ).first()[0]
    schema = _as_struct_ddl(merged) if merged and merged.startswith("OBJECT<") else "STRUCT<>"
    parsed = msgs.select(*SRC_ID, F.from_json(text, schema, JSON_OPTIONS).alias("_j")).select(*SRC_ID, "_j.*")
    return parsed.toDF(*SRC_ID, *distinct_names(parsed.columns[len(SRC_ID):], SRC_ID))


def distinct_names(names: list[str], taken: list[str]) -> list[str]:
    """Column names that differ in more than case, from each other and from ``taken``.

    Of sorted names, the last spelling keeps its own, which is the one in
    lower case; others get a number (``topic``, ``Topic_2``).
    """
    used, seen, out = {n.lower() for n in names}, {n.lower() for n in taken}, []
    for name in reversed(names):
        new, n = name, 1
        while new.lower() in seen or (n > 1 and new.lower() in used):
            n += 1
            new = f"{name}_{n}"
        seen.add(new.lower())
        out.append(new)
    return out[::-1]


# Reference SQL (DuckDB dialect) for the order-message queries that do not parse JSON.

# Each landed record once.
DISTINCT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset",
       CAST("timestamp" AS TIMESTAMP) AS "timestamp", timestampType
FROM order_msgs
"""

# The 5-second micro-batch of every record.
MICRO_BATCHES_SQL = """
SELECT DISTINCT topic AS src_topic, partition AS src_partition, "offset" AS src_offset,
       epoch_us("timestamp") // 5000000 AS batch_id,
       CAST(to_timestamp((epoch_us("timestamp") // 5000000) * 5) AS TIMESTAMP) AS batch_time
FROM order_msgs
"""
