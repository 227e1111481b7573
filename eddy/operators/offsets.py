"""Kafka offset bookkeeping: gaps, lateness, resume points, backlog, commit log.

Per-partition questions ("the previous offset", "the largest timestamp so
far") are order-dependent, and a Kafka partition can hold far more records
than one task should sort. Offsets are therefore cut into fixed blocks of
``OFFSET_BLOCK`` offsets: the ordered window runs within a block, and a
second window over the much smaller table of per-block summaries carries the
state from one block to the next. No task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.text import floor_div

# Offsets per block of the ordered per-partition windows.
OFFSET_BLOCK = 1 << 20
PARTITION = ["topic", "partition"]


def _blocked(df: DataFrame, block: int) -> DataFrame:
    # The not-null filter is stated once here, so every branch built on the
    # result has the same plan and Spark computes the shared input once.
    return df.withColumn("_blk", floor_div(F.col("offset"), block)).where(
        F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("_blk").isNotNull()
    )


def offset_gaps(ids: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """``topic, partition, gap_start, gap_end, missing`` for offsets absent inside a partition.

    ``ids`` holds distinct ``topic, partition, offset``. Gaps inside a block
    come from the previous offset in the block; gaps that cross a block
    boundary come from the previous non-empty block's largest offset.
    """
    d = _blocked(ids.select(*PARTITION, "offset"), block)
    w = Window.partitionBy(*PARTITION, "_blk").orderBy("offset")
    inner = d.select(*PARTITION, F.lag("offset").over(w).alias("prev"), "offset")
    blocks = d.groupBy(*PARTITION, "_blk").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy(*PARTITION).orderBy("_blk")
    across = blocks.select(*PARTITION, F.lag("hi").over(wb).alias("prev"), F.col("lo").alias("offset"))
    pairs = inner.unionByName(across)
    return pairs.where(F.col("prev").isNotNull() & (F.col("offset") > F.col("prev") + 1)).select(
        *PARTITION,
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def lateness(recs: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """``topic, partition, offset, late_ms`` for distinct records; ``late_ms`` null when on time.

    A record is late when its timestamp is before the largest timestamp of
    any record with a smaller offset in its partition; ``late_ms`` is that
    difference in whole milliseconds, rounded down. ``recs`` holds distinct
    records with ``topic, partition, offset, timestamp``.
    """
    d = _blocked(recs.select(*PARTITION, "offset", "timestamp"), block)
    before = Window.partitionBy(*PARTITION, "_blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = d.withColumn("_in_blk", F.max("timestamp").over(before))
    blocks = d.groupBy(*PARTITION, "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy(*PARTITION).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*PARTITION, "_blk", F.max("_bmax").over(earlier).alias("_prev_blks"))
    prior = F.greatest(F.col("_in_blk"), F.col("_prev_blks"))
    late_ms = F.when(
        F.col("timestamp") < prior,
        F.floor((F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))) / F.lit(1000)),
    ).cast("long")
    return rows.join(carried, [*PARTITION, "_blk"]).select(*PARTITION, "offset", late_ms.alias("late_ms"))


def late_arrivals(recs: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """``topic, partition, records, late, max_late_ms, p_late`` per Kafka partition (see :func:`lateness`)."""
    return lateness(recs, block).groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("late_ms").alias("late"),
        F.coalesce(F.max("late_ms"), F.lit(0)).cast("long").alias("max_late_ms"),
        (F.count("late_ms") / F.count(F.lit(1))).cast("double").alias("p_late"),
    )


def watermark_delays(recs: DataFrame, quantiles=(0.5, 0.99), block: int = OFFSET_BLOCK) -> DataFrame:
    """Per Kafka topic: how late its late records are, and a watermark delay that keeps almost all.

    ``topic, records, late, p50_late_ms, p99_late_ms, max_late_ms,
    suggested_delay_s``: quantiles of the lateness of late records (from a
    mergeable quantile sketch, rank error 1/10000), and the 0.99 quantile
    rounded up to whole seconds as the delay that would keep 99% of the late
    records (0 when nothing is late).
    """
    late = lateness(recs, block)
    q = F.percentile_approx("late_ms", list(quantiles), 10000)
    stats = late.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("late_ms").alias("late"),
        q.alias("_q"),
        F.coalesce(F.max("late_ms"), F.lit(0)).cast("long").alias("max_late_ms"),
    )
    return stats.select(
        "topic", "records", "late",
        F.col("_q")[0].cast("long").alias("p50_late_ms"),
        F.col("_q")[1].cast("long").alias("p99_late_ms"),
        "max_late_ms",
        F.coalesce(F.ceil(F.col("_q")[1] / F.lit(1000)), F.lit(0)).cast("long").alias("suggested_delay_s"),
    )


def partition_first_offsets(ids: DataFrame) -> DataFrame:
    """``topic, partition, first_offset``: the smallest offset present per partition."""
    return ids.groupBy(*PARTITION).agg(F.min("offset").alias("first_offset"))


def resume_points(commits: DataFrame, first_offsets: DataFrame) -> DataFrame:
    """Where each partition resumes after a stop.

    ``topic, partition, resume_offset, last_run_id, last_batch_id, committed``.
    The resume point is the largest committed ``end_offset`` (ties: latest
    commit, then the larger run); a partition never committed resumes at its
    first offset. Planned but uncommitted batches (null ``commit_time``) never
    move it.
    """
    done = (
        commits.where(F.col("commit_time").isNotNull())
        .groupBy(*PARTITION)
        .agg(F.max(F.struct("end_offset", "commit_time", "run_id", "batch_id")).alias("last"))
    )
    return first_offsets.join(done, PARTITION, "left").select(
        *PARTITION,
        F.coalesce(F.col("last.end_offset"), F.col("first_offset")).alias("resume_offset"),
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.batch_id").alias("last_batch_id"),
        F.col("last").isNotNull().alias("committed"),
    )


def after_resume(recs: DataFrame, resume: DataFrame) -> DataFrame:
    """Records at or after their partition's resume point.

    The resume points are broadcast: there is one per Kafka partition, however
    many records there are, and shuffling records by partition would put a
    whole partition into one task.
    """
    points = F.broadcast(resume.select(*PARTITION, "resume_offset"))
    return recs.join(points, PARTITION).where(F.col("offset") >= F.col("resume_offset")).drop(
        "resume_offset"
    )


def backlog(recs: DataFrame, resume: DataFrame) -> DataFrame:
    """``topic, partition, resume_offset, latest_offset, backlog, oldest_ts`` per partition.

    ``recs`` holds distinct records with ``topic, partition, offset, timestamp``.
    """
    points = F.broadcast(resume.select(*PARTITION, "resume_offset"))
    pending = F.col("offset") >= F.col("resume_offset")
    return (
        recs.join(points, PARTITION)
        .groupBy(*PARTITION, "resume_offset")
        .agg(
            F.max("offset").alias("latest_offset"),
            F.count_if(pending).cast("long").alias("backlog"),
            F.min(F.when(pending, F.col("timestamp"))).alias("oldest_ts"),
        )
    )


def commit_log_check(commits: DataFrame, first_offsets: DataFrame) -> DataFrame:
    """Each committed batch with the previous commit's end and whether they meet.

    Commits are ordered per partition by commit time, run and batch; the
    first must start at the partition's first offset, every later one where
    the previous ended.
    """
    done = commits.where(F.col("commit_time").isNotNull())
    w = Window.partitionBy(*PARTITION).orderBy("commit_time", "run_id", "batch_id")
    ordered = done.select(
        *PARTITION, "run_id", "batch_id", "start_offset", "end_offset",
        F.lag("end_offset").over(w).alias("prev_end"),
    )
    joined = ordered.join(first_offsets, PARTITION, "left")
    contiguous = F.when(
        F.col("prev_end").isNull(), F.coalesce(F.col("start_offset") == F.col("first_offset"), F.lit(False))
    ).otherwise(F.col("start_offset") == F.col("prev_end"))
    return joined.select(
        *PARTITION, "run_id", "batch_id", "start_offset", "end_offset", "prev_end",
        contiguous.alias("contiguous"),
    )


def hot_keys(recs: DataFrame, k: int = 10) -> DataFrame:
    """``topic, rank, key, records, share``: the ``k`` keys with most records per topic.

    Counting per (topic, key) combines map-side, so a key holding a large
    share of the records costs one row per map task. ``row_number`` with a
    rank filter lets Spark keep only the top ``k`` per topic before the
    window's shuffle. Ties go to the smaller key bytes.
    """
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_all"))
    # The null key ranks after every real key and is dropped after ranking,
    # so both branches read the same per-key counts.
    w = Window.partitionBy("topic").orderBy(
        F.col("key").isNull().asc(), F.desc("records"), F.asc("key")
    )
    top = (
        per_key.withColumn("rank", F.row_number().over(w))
        .where((F.col("rank") <= k) & F.col("key").isNotNull())
    )
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int"),
        "key",
        F.col("records").cast("long"),
        (F.col("records") / F.col("_all")).cast("double").alias("share"),
    )


def partition_summary(rows: DataFrame) -> DataFrame:
    """Per Kafka partition: rows, records, offset and time ranges, null and rejected values.

    ``rows`` holds every landed row with ``topic, partition, offset,
    timestamp, is_null, rejected``. Repeats collapse in a first aggregation
    keyed by record; the second works on one row per record.
    """
    per_record = rows.groupBy(*PARTITION, "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("timestamp"),
        F.max("is_null").alias("is_null"),
        F.max("rejected").alias("rejected"),
    )
    return per_record.groupBy(*PARTITION).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if("is_null").cast("long").alias("null_values"),
        F.count_if("rejected").cast("long").alias("rejected"),
    )
