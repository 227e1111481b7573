"""Kafka bookkeeping queries: offsets, lateness, resume points, ingest summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.json import accepted_message
from eddy.operators import offsets as O
from eddy.sources.kafka import RECORD_ID, distinct_records, landed_records
from eddy.sources.tables import read_table

ORDER_MSGS = "order_msgs"
LINE_MSGS = "line_msgs"
OFFSET_COMMITS = "offset_commits"


def _ids(spark: SparkSession, root: str, name: str, *cols: str) -> DataFrame:
    return distinct_records(landed_records(spark, root, name).select(*RECORD_ID, *cols))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Offset ranges missing inside each partition of the Kafka text-line topics."""
    return O.offset_gaps(_ids(spark, root, LINE_MSGS))


def late_arrivals_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """How many records of each order partition arrive late, and by how much."""
    return O.late_arrivals(_ids(spark, root, ORDER_MSGS, "timestamp"))


def watermark_delay_suggestion(spark: SparkSession, root: str) -> DataFrame:
    """Per order topic, lateness quantiles of late records and a watermark delay keeping 99% of them."""
    return O.watermark_delays(_ids(spark, root, ORDER_MSGS, "timestamp"))


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Where each text-line partition resumes after a stop, from the offset log."""
    first = O.partition_first_offsets(landed_records(spark, root, LINE_MSGS))
    return O.resume_points(read_table(spark, root, OFFSET_COMMITS), first)


def consumer_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Records each text-line partition still has to process, and the oldest one's time."""
    recs = _ids(spark, root, LINE_MSGS, "timestamp")
    resume = O.resume_points(read_table(spark, root, OFFSET_COMMITS), O.partition_first_offsets(recs))
    return O.backlog(recs, resume).select(
        "topic", "partition", "resume_offset", "latest_offset", "backlog", "oldest_ts"
    )


def commit_log_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether committed batches cover each partition's offsets without gap or overlap."""
    first = O.partition_first_offsets(landed_records(spark, root, LINE_MSGS))
    return O.commit_log_check(read_table(spark, root, OFFSET_COMMITS), first)


def hot_keys_by_topic(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` Kafka keys with the most order records per topic, and their share."""
    return O.hot_keys(_ids(spark, root, ORDER_MSGS, "key"), k)


def partition_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order partition: rows, records, offset and time ranges, null and rejected values."""
    raw = landed_records(spark, root, ORDER_MSGS)
    rows = raw.select(
        *RECORD_ID,
        "timestamp",
        F.col("value").isNull().alias("is_null"),
        (~F.coalesce(accepted_message("value"), F.lit(False))).alias("rejected"),
    )
    return O.partition_summary(rows)


# Reference SQL (DuckDB dialect) for the offset queries.

# Missing offset ranges inside each partition of the text-line topics.
OFFSET_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT topic, partition, "offset" FROM line_msgs),
pairs AS (SELECT topic, partition, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev,
                 "offset" FROM ids)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM pairs WHERE prev IS NOT NULL AND "offset" > prev + 1
"""

# Late records per order partition.
LATE_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM order_msgs),
prior AS (SELECT topic, partition, "timestamp",
                 max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM recs)
SELECT topic, partition, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE "timestamp" < before) AS BIGINT) AS late,
       CAST(coalesce(max(CASE WHEN "timestamp" < before
                              THEN (epoch_us(before) - epoch_us("timestamp")) // 1000 END), 0) AS BIGINT) AS max_late_ms,
       CAST(COUNT(*) FILTER (WHERE "timestamp" < before) AS DOUBLE) / COUNT(*) AS p_late
FROM prior GROUP BY topic, partition
"""

_RESUME = """
WITH firsts AS (SELECT topic, partition, min("offset") AS first_offset FROM line_msgs GROUP BY 1, 2),
done AS (SELECT * FROM offset_commits WHERE commit_time IS NOT NULL),
best AS (SELECT topic, partition, end_offset, run_id, batch_id FROM done
         QUALIFY row_number() OVER (PARTITION BY topic, partition
                                    ORDER BY end_offset DESC, commit_time DESC, run_id DESC, batch_id DESC) = 1),
resume AS (SELECT f.topic, f.partition, coalesce(b.end_offset, f.first_offset) AS resume_offset,
                  b.run_id AS last_run_id, b.batch_id AS last_batch_id, b.end_offset IS NOT NULL AS committed
           FROM firsts f LEFT JOIN best b USING (topic, partition))
"""

# Resume point of each text-line partition.
RESUME_POINTS_SQL = _RESUME + "SELECT * FROM resume"

# Records left to process per text-line partition.
BACKLOG_SQL = _RESUME + """,
recs AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM line_msgs)
SELECT r.topic, r.partition, r.resume_offset, max(x."offset") AS latest_offset,
       CAST(COUNT(*) FILTER (WHERE x."offset" >= r.resume_offset) AS BIGINT) AS backlog,
       CAST(min(x."timestamp") FILTER (WHERE x."offset" >= r.resume_offset) AS TIMESTAMP) AS oldest_ts
FROM resume r JOIN recs x USING (topic, partition) GROUP BY 1, 2, 3
"""

# Committed batches with the previous commit's end and whether they meet.
COMMIT_CHAIN_SQL = """
WITH firsts AS (SELECT topic, partition, min("offset") AS first_offset FROM line_msgs GROUP BY 1, 2),
done AS (SELECT *, lag(end_offset) OVER (PARTITION BY topic, partition ORDER BY commit_time, run_id, batch_id) AS prev_end
         FROM offset_commits WHERE commit_time IS NOT NULL)
SELECT d.topic, d.partition, d.run_id, d.batch_id, d.start_offset, d.end_offset, d.prev_end,
       CASE WHEN d.prev_end IS NULL THEN coalesce(d.start_offset = f.first_offset, false)
            ELSE d.start_offset = d.prev_end END AS contiguous
FROM done d LEFT JOIN firsts f USING (topic, partition)
"""

# The ten keys with most records per order topic.
HOT_KEYS_SQL = """
WITH recs AS (SELECT DISTINCT topic, partition, "offset", key FROM order_msgs),
totals AS (SELECT topic, COUNT(*) AS n FROM recs GROUP BY topic),
per_key AS (SELECT topic, key, COUNT(*) AS records FROM recs WHERE key IS NOT NULL GROUP BY topic, key)
SELECT p.topic, CAST(row_number() OVER (PARTITION BY p.topic ORDER BY records DESC, key ASC) AS INTEGER) AS "rank",
       key, CAST(records AS BIGINT) AS records, CAST(records AS DOUBLE) / t.n AS share
FROM per_key p JOIN totals t USING (topic) QUALIFY "rank" <= 10
"""
