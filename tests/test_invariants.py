"""Invariants that hold whatever the data: sums across windows, types and batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eddy.plans import messages as M
from eddy.plans import words as Wp


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_window_sums(spark, root):
    records = M.topic_messages(spark, root, fields=()).count()
    totals = M.window_total_count(spark, root)
    fanout = M.multi_window_fanout(spark, root)
    per_spec = {r.spec: r.s for r in totals.groupBy("spec").agg(F.sum("n").alias("s")).collect()}
    assert per_spec == {"1s": records, "10s_5s": 2 * records, "60s_10s": 6 * records}
    by_type = fanout.groupBy("spec", "window_end_s").agg(F.sum("n").alias("n"))
    nonzero = totals.where("n > 0")
    assert by_type.exceptAll(nonzero.select("spec", "window_end_s", "n")).count() == 0
    assert nonzero.select("spec", "window_end_s", "n").exceptAll(by_type).count() == 0


def test_word_sums(spark, root):
    counts = Wp.socket_word_counts(spark, root)
    summary = Wp.batch_word_summary(spark, root)
    tokens = Wp.split_words(spark, root).count()
    assert counts.agg(F.sum("count")).first()[0] == tokens
    assert summary.agg(F.sum("tokens")).first()[0] == tokens
    per_batch = counts.groupBy("batch_id").agg(F.sum("count").alias("tokens"), F.count("name").alias("names"))
    joined = summary.join(per_batch, "batch_id", "left")
    bad = joined.where(
        (F.coalesce(per_batch["tokens"], F.lit(0)) != summary["tokens"])
        | (F.coalesce(F.col("names"), F.lit(0)) != F.col("distinct_names"))
    )
    assert bad.count() == 0
    running = Wp.running_word_totals(spark, root)
    last = running.groupBy("name").agg(F.max("running_total").alias("t"))
    totals = counts.groupBy("name").agg(F.sum("count").alias("t"))
    assert last.exceptAll(totals).count() == 0 and totals.exceptAll(last).count() == 0
