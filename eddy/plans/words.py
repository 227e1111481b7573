"""Word-count queries over received lines (``socket_lines``) and Kafka text lines (``line_msgs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import decode_utf8, tokens
from eddy.operators import offsets as O
from eddy.operators import words as Wd
from eddy.sources.kafka import RECORD_ID, decode_values, distinct_records, landed_records, select_topics
from eddy.sources.socket import landed_lines
from eddy.sources.tables import read_table

SOCKET_LINES = "socket_lines"
LINE_MSGS = "line_msgs"
OFFSET_COMMITS = "offset_commits"


def socket_batches(spark: SparkSession, root: str) -> DataFrame:
    """Received lines with their 5-second ``batch_id``."""
    return Wd.with_batch(landed_lines(spark, root, SOCKET_LINES))


def kafka_lines(spark: SparkSession, root: str, topics: str | None = None) -> DataFrame:
    """Distinct Kafka text records decoded to ``topic, partition, offset, value, ts, batch_id``."""
    recs = landed_records(spark, root, LINE_MSGS).select(*RECORD_ID, "value", "timestamp")
    lines = decode_values(distinct_records(select_topics(recs, topics)))
    return Wd.with_batch(lines)


def split_words(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, name``: every token of every received line."""
    return Wd.split_words(socket_batches(spark, root))


def socket_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, batch_time, name, count`` of the received lines."""
    return Wd.word_counts(split_words(spark, root))


def batch_word_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, tokens, distinct names and empty tokens of each 5-second batch."""
    return Wd.batch_summary(socket_batches(spark, root))


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each word's count in a batch and its total up to and including that batch."""
    return Wd.running_totals(socket_word_counts(spark, root))


def kafka_word_counts(spark: SparkSession, root: str, topics: str | None = "test,lines") -> DataFrame:
    """``batch_id, batch_time, name, count`` of the Kafka text lines of the listed topics."""
    return Wd.word_counts(Wd.split_words(kafka_lines(spark, root, topics)))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring words of the Kafka text lines that meet more often than chance."""
    return Wd.collocations(kafka_lines(spark, root))


def kafka_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """``name, total`` over all Kafka text lines."""
    return Wd.word_totals(kafka_word_counts(spark, root, topics=None))


def restart_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the records after each partition's last committed batch."""
    recs = distinct_records(landed_records(spark, root, LINE_MSGS).select(*RECORD_ID, "value", "timestamp"))
    resume = O.resume_points(read_table(spark, root, OFFSET_COMMITS), O.partition_first_offsets(recs))
    pending = O.after_resume(recs, resume)
    return Wd.word_counts(Wd.split_words(Wd.with_batch(decode_values(pending))))


def approx_distinct_words_per_batch(
    spark: SparkSession, root: str, precision: int = 14
) -> DataFrame:
    """Distinct words per 5-second batch of Kafka text lines, estimated by sketches.

    One sketch of ``2 ** precision`` buckets per batch; small ones hold their
    words' hashes and are exact but for collisions. Words are hashed first, as
    sketches pass over empty strings. A repeated record adds no
    new word, so the landed rows are read directly, without the
    de-duplication shuffle.
    """
    recs = landed_records(spark, root, LINE_MSGS).where(F.col("value").isNotNull())
    lines = Wd.with_batch(recs.select(decode_utf8("value").alias("value"), F.col("timestamp").alias("ts")))
    words = lines.select("batch_id", F.explode(tokens("value")).alias("name"))
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("name"), F.lit(precision)))
    return words.groupBy("batch_id").agg(distinct.cast("double").alias("approx_distinct"))


def trending_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per hour, the ``k`` words whose share of all tokens rose most since the hour before.

    ``hour, rank, name, count, rise``. Within an hour both totals are fixed, so
    ranking compares whole numbers (shares brought to a common denominator)
    and rounding can't swap words. Every count is used for its own hour and
    the next, so no word is joined with itself.
    """
    hour = F.date_trunc("hour", "batch_time")
    counts = kafka_word_counts(spark, root, topics=None).groupBy(hour.alias("hour"), "name").agg(
        F.sum("count").cast("decimal(19,0)").alias("now"))
    zero, next_hour = F.lit(0).cast("decimal(19,0)"), F.col("hour") + F.expr("interval 1 hour")
    totals = counts.groupBy("hour").agg(F.sum("now").cast("decimal(19,0)").alias("all_now"))
    both = [t.select("hour", *keys, F.col(now).alias(now), zero.alias(before)).union(
                t.select(next_hour, *keys, zero, F.col(now))).groupBy("hour", *keys).agg(
                F.sum(now).cast("decimal(19,0)").alias(now), F.sum(before).cast("decimal(19,0)").alias(before))
            for t, keys, now, before in ((counts, ["name"], "now", "before"), (totals, [], "all_now", "all_before"))]
    known = F.greatest("all_before", F.lit(1).cast("decimal(19,0)"))
    rising = both[0].where("now > 0").join(both[1], "hour").withColumn(
        "_rise", F.col("now") * known - F.col("before") * F.col("all_now")).where("_rise > 0")
    top = Window.partitionBy("hour").orderBy(F.desc("_rise"), "name")
    return rising.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k).select(
        "hour", "rank", "name", F.col("now").cast("long").alias("count"),
        (F.col("_rise").cast("double") / known.cast("double") / F.col("all_now").cast("double")).alias("rise"))


def approx_heavy_words(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Words making up at least ``phi`` of all tokens of the Kafka text lines, with counts."""
    words = Wd.split_words(kafka_lines(spark, root, topics=None))
    return Wd.heavy_hitters(words, phi)


def kafka_value_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each Kafka text record's value decoded as UTF-8 and its time; the key is dropped."""
    recs = landed_records(spark, root, LINE_MSGS).select(*RECORD_ID, "value", "timestamp")
    return decode_values(distinct_records(recs))


# Reference SQL (DuckDB dialect) for the queries over received lines.

# Tokens of each received line with its 5-second batch.
_SOCKET_TOKENS = """
WITH lines AS (SELECT value, epoch_us(ts) // 5000000 AS batch_id FROM socket_lines),
tokens AS (
  SELECT batch_id, unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(value, ' '), ' ') END) AS name
  FROM lines)
"""

SOCKET_TOKENS_SQL = _SOCKET_TOKENS + "SELECT batch_id, name FROM tokens"

# Occurrences of each name per batch.
SOCKET_WORD_COUNTS_SQL = _SOCKET_TOKENS + """
SELECT batch_id, CAST(to_timestamp(batch_id * 5) AS TIMESTAMP) AS batch_time, name,
       CAST(COUNT(*) AS BIGINT) AS "count"
FROM tokens GROUP BY batch_id, name
"""

# Lines, tokens, distinct names and empty tokens per batch.
BATCH_SUMMARY_SQL = _SOCKET_TOKENS + """,
line_counts AS (SELECT batch_id, COUNT(*) AS n FROM lines GROUP BY batch_id),
token_stats AS (
  SELECT batch_id, COUNT(name) AS tokens, COUNT(DISTINCT name) AS distinct_names,
         COUNT(*) FILTER (WHERE name = '') AS empty_tokens
  FROM tokens GROUP BY batch_id)
SELECT l.batch_id, CAST(l.n AS BIGINT) AS lines, CAST(coalesce(t.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(t.distinct_names, 0) AS BIGINT) AS distinct_names,
       CAST(coalesce(t.empty_tokens, 0) AS BIGINT) AS empty_tokens
FROM line_counts l LEFT JOIN token_stats t USING (batch_id)
"""

# Each word's count per batch and its running total.
RUNNING_TOTALS_SQL = _SOCKET_TOKENS + """,
counts AS (SELECT batch_id, name, COUNT(*) AS c FROM tokens GROUP BY batch_id, name)
SELECT batch_id, name, CAST(c AS BIGINT) AS "count",
       CAST(SUM(c) OVER (PARTITION BY name ORDER BY batch_id) AS BIGINT) AS running_total
FROM counts
"""

# Every received line as it arrived.
RECEIVED_LINES_SQL = "SELECT value, CAST(ts AS TIMESTAMP) AS ts FROM socket_lines"


def union_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """The accumulated word-count table: every batch's ``name, count`` rows, never merged.

    A name counted in three batches has three rows; the table is the union
    of the per-batch counts, duplicates kept.
    """
    return socket_word_counts(spark, root).select("name", "count")


# All batches' rows of the accumulated word-count table.
ACCUMULATED_ROWS_SQL = _SOCKET_TOKENS + """
SELECT name, CAST(COUNT(*) AS BIGINT) AS "count" FROM tokens GROUP BY batch_id, name
"""
