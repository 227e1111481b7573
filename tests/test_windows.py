"""Window boundaries on five hand-placed messages."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eddy.functions.text import epoch_seconds
from eddy.operators import windows as W

# Five topic-a messages made up for the test: seconds after the epoch and type.
MESSAGES = [(0.2, "add"), (0.7, "delete"), (4.999, "add"), (5.0, "add"), (27.0, "delete")]


def _per_second(spark):
    df = spark.createDataFrame([(t, m) for t, m in MESSAGES], "t double, messageType string")
    df = df.withColumn("sec", epoch_seconds(F.timestamp_micros((F.col("t") * 1_000_000).cast("long"))))
    return W.counts_per_second(df, keys=("messageType",))


def test_by_type_counts(spark):
    rows = W.expand_to_windows(_per_second(spark), W.REPORT_SPECS, keys=("messageType",)).collect()
    got = Counter({(r.spec, r.window_end_s, r.messageType): r.n for r in rows})
    want = Counter({
        ("1s", 1, "add"): 1, ("1s", 1, "delete"): 1, ("1s", 5, "add"): 1, ("1s", 6, "add"): 1,
        ("1s", 28, "delete"): 1,
        ("10s_5s", 5, "add"): 2, ("10s_5s", 5, "delete"): 1, ("10s_5s", 10, "add"): 3,
        ("10s_5s", 10, "delete"): 1, ("10s_5s", 15, "add"): 1, ("10s_5s", 30, "delete"): 1,
        ("10s_5s", 35, "delete"): 1,
    })
    for end in (10, 20):
        want[("60s_10s", end, "add")] = 3
        want[("60s_10s", end, "delete")] = 1
    for end in (30, 40, 50, 60):
        want[("60s_10s", end, "add")] = 3
        want[("60s_10s", end, "delete")] = 2
    for end in (70, 80):
        want[("60s_10s", end, "delete")] = 1
    assert got == want


def test_zero_filled_totals(spark):
    per_second = _per_second(spark).groupBy("sec").agg(F.sum("n").alias("n"))
    lo, hi = W.second_range(per_second)
    rows = W.zero_filled_totals(spark, per_second, W.REPORT_SPECS, lo, hi).collect()
    got = {(r.spec, r.window_end_s): r.n for r in rows}
    ones = {e: 0 for e in range(1, 29)}
    ones.update({1: 2, 5: 1, 6: 1, 28: 1})
    tens = {5: 3, 10: 4, 15: 1, 20: 0, 25: 0, 30: 1, 35: 1}
    minute = {10: 4, 20: 4, 30: 5, 40: 5, 50: 5, 60: 5, 70: 1, 80: 1}
    want = {("1s", e): n for e, n in ones.items()}
    want.update({("10s_5s", e): n for e, n in tens.items()})
    want.update({("60s_10s", e): n for e, n in minute.items()})
    assert got == want
    filled = {(r.spec, r.window_end_s): r.n for r in W.fill_window_totals(
        spark, spark.createDataFrame([(s, e, n) for (s, e), n in want.items() if n > 0],
                                     "spec string, window_end_s long, n long")).collect()}
    assert filled == want


def test_report_lines_for_one_window(spark):
    totals = spark.createDataFrame([("60s_10s", 30, 5)], "spec string, window_end_s long, n long")
    by_type = spark.createDataFrame([("60s_10s", 30, "add", 3), ("60s_10s", 30, None, 2)],
                                    "spec string, window_end_s long, messageType string, n long")
    lines = sorted(r.line for r in W.report_lines(totals, by_type).collect())
    assert lines == sorted([
        "Message count in Topic A in last Minute: 5",
        "Message count in Topic A Broken by Message Type Last Minute: ",
        "(add,3)",
        "(null,2)",
    ])
