"""Word queries over Kafka text lines against the plain-Python model."""

from __future__ import annotations

import os
from collections import Counter
from fractions import Fraction

import pytest

from eddy.operators.words import heavy_hitters
from eddy.plans import words as Wp
from tests import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, model.distinct_records(os.path.join(root, "line_msgs.parquet"))


def _tokens(records, topics=None):
    for r in records:
        if r["value"] is None or (topics and r["topic"] not in topics):
            continue
        line = r["value"].decode("utf-8", errors="replace")
        b = model.epoch_floor(r["timestamp"]) // 5
        for t in model.java_split(line):
            yield b, t


def test_decode_and_word_counts(spark, case):
    root, records = case
    got = {(r.topic, r.partition, r.offset): r.value for r in Wp.kafka_value_decode(spark, root).collect()}
    assert got == {(r["topic"], r["partition"], r["offset"]): r["value"].decode("utf-8", errors="replace")
                   for r in records if r["value"] is not None}
    want = Counter(_tokens(records, {"test", "lines"}))
    counts = Counter({(r.batch_id, r.name): r["count"] for r in Wp.kafka_word_counts(spark, root).collect()})
    assert counts == want


def test_heavy_words_and_distinct_per_batch(spark, case):
    root, records = case
    toks = list(_tokens(records))
    freq = Counter(t for _, t in toks)
    n = len(toks)
    got = {r.name: r.approx_count for r in Wp.approx_heavy_words(spark, root).collect()}
    for name, f in freq.items():
        if f >= Fraction(1, 100) * n:
            assert name in got
        if f < Fraction(9, 1000) * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - freq[name]) <= 0.001 * n
    per_batch = {}
    for b, t in toks:
        per_batch.setdefault(b, set()).add(t)
    dist = {r.batch_id: r.approx_distinct for r in Wp.approx_distinct_words_per_batch(spark, root).collect()}
    assert set(dist) == set(per_batch)
    assert all(abs(dist[b] - len(s)) <= 0.05 * len(s) for b, s in per_batch.items())


def test_heavy_words_among_more_names_than_a_sketch_holds(spark):
    # Made-up tokens: two frequent names, one just too rare, and 150,000 that come once.
    n = 160_000
    frequent = {"": 6_000, "edge": 1_600, "under": 1_400}
    names = spark.range(0, n, 1, 8).selectExpr(
        "pmod(id * 7919, 160000) as k").selectExpr(
        "case when k < 6000 then '' when k < 7600 then 'edge' when k < 9000 then 'under' else concat('w', k) end as name")
    got = {r.name: r.approx_count for r in heavy_hitters(names, 0.01).collect()}
    assert set(got) == {"", "edge"}
    assert all(0 <= c - frequent[name] <= 0.001 * n for name, c in got.items())
    assert heavy_hitters(names.where("false"), 0.01).collect() == []
