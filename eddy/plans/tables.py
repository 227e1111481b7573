"""Queries over the stored word-count table (``prior_counts``).

The table holds ``name, count, run_id, batch_id, batch_time`` rows appended
batch by batch by several streaming runs, including second copies written
when a batch was replayed, and rows of an older writer without run or batch.
Queries that store something write below the session's checkpoint folder,
each run in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import bucket
from eddy.operators import tables as Tb
from eddy.session import run_dir
from eddy.sources.tables import read_table, table_path

PRIOR_COUNTS = "prior_counts"

# Each word's total over every row of the live word-count view.
WORD_TOTALS_SQL = "SELECT name, CAST(SUM(`count`) AS BIGINT) AS total FROM {view} GROUP BY name"


def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def word_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRIOR_COUNTS).select(*Tb.WORD_TABLE_SCHEMA.fieldNames())


def parquet_external_table(spark: SparkSession, root: str, t: str | None = None) -> DataFrame:
    """Register the stored word counts as catalog table ``t`` and scan it with SQL."""
    t = t or _fresh_name("word_counts")
    Tb.register_table(spark, t, table_path(root, PRIOR_COUNTS), Tb.WORD_TABLE_SCHEMA)
    Tb.refresh(spark, t)
    return spark.sql(f"SELECT * FROM {t}")


def sink_parquet_ignore(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the word counts to ``path`` twice with mode ``ignore``; the second write is a no-op."""
    path = path or f"{run_dir(spark, 'sink_parquet_ignore')}/table"
    rows = word_table(spark, root)
    Tb.write_if_absent(rows, path)
    Tb.write_if_absent(rows, path)
    return spark.read.parquet(path)


def sql_over_live_table(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """Each word's total across all batches, asked in SQL through the live view."""
    t = _fresh_name("word_counts")
    Tb.register_table(spark, t, table_path(root, PRIOR_COUNTS), Tb.WORD_TABLE_SCHEMA)
    view = view or _fresh_name("word_counts_live")
    Tb.publish_view(spark, t, view)
    return spark.sql(WORD_TOTALS_SQL.format(view=f"global_temp.{view}"))


def retain_24h(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rows of the batches in the 24 hours up to ``as_of`` (default: the newest batch)."""
    df = word_table(spark, root)
    as_of = as_of if as_of is not None else Tb.latest_batch_time(df)
    return Tb.retained(df, as_of)


def expire_older_than_24h(spark: SparkSession, table: str, versions_dir: str, as_of=None) -> str:
    """Remove expired batches from storage: the table switches to a version without them."""
    df = spark.table(table)
    as_of = as_of if as_of is not None else Tb.latest_batch_time(df)
    return Tb.replace_rows(spark, table, Tb.retained(df, as_of), versions_dir)


def dedupe_replayed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The word-count table without second copies of replayed batches, stored as a new version."""
    base = run_dir(spark, "dedupe_replayed_batches")
    t = _fresh_name("word_counts")
    Tb.register_table(spark, t, table_path(root, PRIOR_COUNTS), Tb.WORD_TABLE_SCHEMA)
    Tb.replace_rows(spark, t, Tb.replay_copies_removed(spark.table(t)), base)
    return spark.table(t)


def compact_word_table(spark: SparkSession, root: str,
                       target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The word-count table rewritten into files near ``target_file_bytes``, read back."""
    base = run_dir(spark, "compact_word_table")
    t = _fresh_name("word_counts")
    Tb.register_table(spark, t, table_path(root, PRIOR_COUNTS), Tb.WORD_TABLE_SCHEMA)
    Tb.compact(spark, t, base, target_file_bytes)
    return spark.table(t)


def hourly_word_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals per word, with the number of distinct batches behind each."""
    df = word_table(spark, root).where(F.col("batch_time").isNotNull())
    # The UTC hour from epoch arithmetic, whatever the session time zone.
    hour = F.timestamp_seconds(bucket("batch_time", 3600) * F.lit(3600))
    return df.groupBy(hour.alias("hour"), "name").agg(
        F.sum("count").cast("long").alias("total"),
        F.count_distinct(F.struct("run_id", "batch_id")).cast("long").alias("batches"),
    )


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per streaming run: rows, batches, time span, batch ids and replayed rows."""
    df = word_table(spark, root).where(F.col("run_id").isNotNull())
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("run_id").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count_distinct("batch_id").cast("long").alias("batches"),
        F.min("batch_time").alias("first_batch_time"),
        F.max("batch_time").alias("last_batch_time"),
        F.min("batch_id").alias("min_batch_id"),
        F.max("batch_id").alias("max_batch_id"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def top_words_last_24h(spark: SparkSession, root: str, k: int = 20, as_of=None) -> DataFrame:
    """The ``k`` words with the largest totals over the last 24 hours of batches."""
    df = word_table(spark, root)
    as_of = as_of if as_of is not None else Tb.latest_batch_time(df)
    totals = Tb.retained(df, as_of).groupBy("name").agg(F.sum("count").cast("long").alias("total"))
    # Names order by their UTF-8 bytes on ties.
    w = Window.orderBy(F.desc("total"), F.asc(F.col("name").cast("binary")))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "name", "total")
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what each query above returns; the tests compare the two.

# Every stored row of the word-count table.
STORED_ROWS_SQL = (
    "SELECT name, \"count\", run_id, batch_id, CAST(batch_time AS TIMESTAMP) AS batch_time FROM prior_counts"
)

# Each word's total over all rows.
WORD_TOTAL_SQL = (
    "SELECT name, CAST(SUM(\"count\") AS BIGINT) AS total FROM prior_counts GROUP BY name"
)

# Rows of the 24 hours up to the newest batch.
RETAINED_ROWS_SQL = """
SELECT name, "count", run_id, batch_id, CAST(batch_time AS TIMESTAMP) AS batch_time FROM prior_counts
WHERE batch_time > (SELECT max(batch_time) FROM prior_counts) - INTERVAL 24 HOUR
  AND batch_time <= (SELECT max(batch_time) FROM prior_counts)
"""

# The table without second copies of replayed batches.
REPLAY_FREE_ROWS_SQL = """
SELECT DISTINCT name, "count", run_id, batch_id, CAST(batch_time AS TIMESTAMP) AS batch_time
FROM prior_counts WHERE run_id IS NOT NULL
UNION ALL
SELECT name, "count", run_id, batch_id, CAST(batch_time AS TIMESTAMP) AS batch_time
FROM prior_counts WHERE run_id IS NULL
"""

# Hourly totals and distinct batches per word.
HOURLY_TOTALS_SQL = """
SELECT CAST(to_timestamp((epoch_us(batch_time) // 3600000000) * 3600) AS TIMESTAMP) AS hour, name, CAST(SUM("count") AS BIGINT) AS total,
       CAST(COUNT(DISTINCT (run_id, batch_id)) AS BIGINT) AS batches
FROM prior_counts WHERE batch_time IS NOT NULL GROUP BY 1, 2
"""

# One summary row per streaming run.
RUN_SUMMARY_SQL = """
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS "rows", CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(min(batch_time) AS TIMESTAMP) AS first_batch_time, CAST(max(batch_time) AS TIMESTAMP) AS last_batch_time,
       min(batch_id) AS min_batch_id, max(batch_id) AS max_batch_id,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM prior_counts d WHERE d.run_id = p.run_id)) AS BIGINT) AS repeated_rows
FROM prior_counts p WHERE run_id IS NOT NULL GROUP BY run_id
"""

# The 20 largest word totals of the last 24 hours.
TOP_WORDS_SQL = """
WITH recent AS (""" + RETAINED_ROWS_SQL + """),
totals AS (SELECT name, CAST(SUM("count") AS BIGINT) AS total FROM recent GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY total DESC, encode(name) ASC) AS INTEGER) AS "rank", name, total
FROM totals QUALIFY "rank" <= 20
"""


def publish_live_view(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """Every stored word-count row, read through the global view published over the table."""
    t = _fresh_name("word_counts")
    Tb.register_table(spark, t, table_path(root, PRIOR_COUNTS), Tb.WORD_TABLE_SCHEMA)
    return Tb.publish_view(spark, t, view or _fresh_name("word_counts_live"))
