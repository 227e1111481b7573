"""Per-minute topic-a volume by message type: what is normal, what deviates, what comes next.

Minutes run from the first to the last minute holding a topic-a message;
minutes in which a type has no message count as 0 for that type. The zeros
are never generated row by row: medians come from small histograms of
per-minute counts (with one extra row for the zero minutes), and the trend
from closed-form sums in which absent minutes contribute nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import floor_div
from eddy.operators.periods import level_periods
from eddy.plans.messages import topic_messages
from eddy.session import materialize

MINUTE = 60


def minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """``minute, messageType, n`` for minutes and types with at least one topic-a message.

    ``minute`` is the minute's index (epoch seconds // 60); its end is
    ``(minute + 1) * 60``.
    """
    msgs = topic_messages(spark, root)
    return msgs.groupBy(floor_div(F.col("sec"), MINUTE).alias("minute"), "messageType").agg(
        F.count(F.lit(1)).alias("n")
    )


def _join_types(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``messageType`` where a null type is a group like any other."""
    r = right.withColumnRenamed("messageType", "_rtype")
    joined = left.join(r, left["messageType"].eqNullSafe(r["_rtype"]), "left")
    return joined.drop("_rtype")


def _weighted_median(hist: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """``key, median``: the lower median of ``value`` weighted by ``weight`` per ``key``."""
    run = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    ranked = hist.select(
        key, value, F.sum(weight).over(run).alias("_upto"), F.sum(weight).over(whole).alias("_all")
    )
    return ranked.where(F.col("_upto") * 2 >= F.col("_all")).groupBy(key).agg(
        F.min(value).alias("median")
    )


def window_count_anomaly(spark: SparkSession, root: str, threshold: float = 4.0) -> DataFrame:
    """Minutes whose topic-a count for a type is far from that type's normal volume.

    Normal is the median per-minute count of the type over the whole span
    (zero minutes included); spread is the median absolute deviation. A
    minute is flagged when ``|n - median| > threshold * 1.4826 * MAD`` (or,
    when MAD is 0, when one of ``n`` and the median exceeds ``threshold`` times
    the other, taken as 1 at least). Output: ``window_end_s, messageType, n,
    baseline, mad, score, is_anomaly`` for every minute of the span and type,
    minutes without messages included, so outages show.
    """
    counts = materialize(minute_counts(spark, root))
    span = counts.agg((F.max("minute") - F.min("minute") + 1).alias("_minutes"), F.min("minute"))
    present = counts.groupBy("messageType").agg(F.count(F.lit(1)).alias("_busy"))
    # The span is a single number; reading it keeps the plan free of cartesian joins.
    minutes, first = span.first()
    minutes, first = minutes or 0, first or 0
    zero_rows = present.select(
        "messageType", F.lit(0).cast("long").alias("n"), (F.lit(minutes) - F.col("_busy")).alias("f")
    ).where(F.col("f") > 0)
    hist = (
        counts.groupBy("messageType", "n").agg(F.count(F.lit(1)).alias("f"))
        .unionByName(zero_rows)
    )
    med = _weighted_median(hist, "messageType", "n", "f")
    dev = _join_types(hist, med).select(
        "messageType", F.abs(F.col("n") - F.col("median")).alias("d"), "f"
    ).groupBy("messageType", "d").agg(F.sum("f").alias("f"))
    mad = _weighted_median(dev, "messageType", "d", "f").withColumnRenamed("median", "mad")
    stats = _join_types(med, mad)
    scale = F.col("mad") * F.lit(1.4826)
    score = F.when(scale > 0, F.abs(F.col("n") - F.col("median")) / scale)
    more, less = F.greatest("n", "median"), F.greatest(F.least("n", "median"), F.lit(1))
    far_from_flat = more > F.lit(threshold) * less
    flagged = F.when(scale > 0, score > F.lit(threshold)).otherwise(far_from_flat)
    every = present.select(
        F.explode(F.sequence(F.lit(first), F.lit(first + max(minutes, 1) - 1))).alias("minute"), "messageType",
        F.lit(0).cast("long").alias("n"))
    series = counts.select("minute", "messageType", "n").union(every).groupBy("minute", "messageType").agg(F.sum("n").alias("n"))
    return _join_types(series, stats).select(
        ((F.col("minute") + 1) * MINUTE).alias("window_end_s"),
        "messageType",
        F.col("n").cast("long").alias("n"),
        F.col("median").cast("double").alias("baseline"),
        F.col("mad").cast("double").alias("mad"),
        score.cast("double").alias("score"),
        flagged.alias("is_anomaly"),
    )


def message_rate_forecast(
    spark: SparkSession, root: str, half_life: float = 60.0, horizon: int = 5, until_minute: int | None = None,
) -> DataFrame:
    """Forecast topic-a counts per type for the ``horizon`` minutes after the last one seen.

    The forecast is half the type's mean per-minute count over the whole
    history and half its weighted recent mean, where a minute's weight halves
    every ``half_life`` minutes; minutes without messages count as 0. Every
    type ever seen gets a forecast. ``until_minute`` (a minute index, epoch
    seconds // 60) ends the history there, to score forecasts against the
    minutes that followed. Output: ``messageType, window_end_s, forecast``.
    """
    counts = minute_counts(spark, root)
    if until_minute is not None:
        counts = counts.where(F.col("minute") <= F.lit(until_minute))
    counts = materialize(counts)
    first, last = counts.agg(F.min("minute"), F.max("minute")).first()
    if last is None:
        return spark.createDataFrame([], "messageType string, window_end_s bigint, forecast double")
    length, fade = last - first + 1, 0.5 ** (1 / half_life)
    weights = (1 - fade**length) / (1 - fade)
    recent = F.sum(F.col("n") * F.pow(F.lit(fade), F.lit(last) - F.col("minute"))) / F.lit(weights)
    level = counts.groupBy("messageType").agg((recent / 2 + F.sum("n") / F.lit(2.0 * length)).alias("forecast"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return level.select("messageType", "forecast", steps).select(
        "messageType", ((F.lit(last) + F.col("h") + 1) * MINUTE).cast("long").alias("window_end_s"),
        F.col("forecast").cast("double"))


def volume_shifts(spark: SparkSession, root: str, least: int = 60, cost: int = 20) -> DataFrame:
    """Periods in which each type's per-minute topic-a volume kept its level: where it changed for good.

    A period has at least ``least`` minutes and costs ``cost`` times the
    type's usual spread (the median absolute deviation over all minutes, 1 at
    least), so short spikes and dips don't pay for one of their own. Output:
    ``messageType, from_s, to_s, level, change``, the change being that from
    the period before.
    """
    counts = materialize(minute_counts(spark, root))
    first, last = counts.agg(F.min("minute"), F.max("minute")).first()

    def periods(table: pa.Table) -> pa.Table:
        series = np.zeros(last - first + 1, "i8")
        series[table.column("minute").to_numpy() - first] = table.column("n").to_numpy()
        middle = (len(series) - 1) // 2
        spread = np.sort(np.abs(series - np.sort(series)[middle]))[middle]
        starts = level_periods(series, cost * max(1, int(spread)), least)
        levels = [float(np.median(part)) for part in np.split(series, starts[1:])]
        edges = [(first + s) * MINUTE for s in [*starts, len(series)]]
        return pa.table({
            "messageType": pa.array([table.column("messageType")[0].as_py()] * len(starts), pa.string()),
            "from_s": pa.array(edges[:-1], pa.int64()), "to_s": pa.array(edges[1:], pa.int64()), "level": levels,
            "change": pa.array([None, *np.diff(levels).tolist()], pa.float64())})

    return counts.groupBy("messageType").applyInArrow(
        periods, "messageType string, from_s long, to_s long, level double, change double")
