"""Collocations, phrase search and volume shifts against plain Python over whole tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.operators.periods import level_periods
from eddy.plans import streams as S
from eddy.plans import trends as Tr
from eddy.plans import words as Wp
from eddy.streaming import phrases
from tests import model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def lines(root):
    """Time and words of every distinct text record."""
    records = model.distinct_records(os.path.join(root, "line_msgs.parquet"))
    return [(r["timestamp"], [w for w in r["value"].decode("utf-8", errors="replace").split(" ") if w])
            for r in records if r["value"] is not None]


def test_collocations(spark, root, lines):
    pairs = Counter(p for _, words in lines for p in pairwise(words))
    total, first, second = pairs.total(), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    want = {}
    for (a, b), n in pairs.items():
        r, c = first[a], second[b]
        table = [(n, r * c), (r - n, r * (total - c)), (c - n, (total - r) * c), (total - r - c + n, (total - r) * (total - c))]
        score = 2 * sum(k * math.log(k * total / e) for k, e in table if k)
        if n >= 2 and n * total > r * c and score >= 10.83:
            want[a, b] = n, pytest.approx(score, rel=1e-6)
    got = Wp.word_collocations(spark, root).collect()
    assert len(got) == len(want) > 0
    assert {(r.word1, r.word2): (r.n, r.score) for r in got} == want


def test_phrase_search(spark, root, lines):
    searches = {tuple(w for w in r.value.split(" ") if w) for r in spark.read.parquet(f"{root}/socket_lines.parquet").collect()} - {()}
    by_size = defaultdict(set)
    for words in searches:
        by_size[len(words)].add(words)
    found = defaultdict(list)
    for ts, words in lines:
        for size, wanted in by_size.items():
            for phrase in {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} & wanted:
                found[phrase].append(ts)
    want = {(" ".join(p), len(found[p]), max(found[p], default=None)) for p in searches}
    got = S.phrase_search_job(spark, root).collect()
    assert len(got) == len(want) and {(r.phrase, r.lines, r.last_ts and r.last_ts.replace(tzinfo=None)) for r in got} == {
        (p, n, t and t.replace(tzinfo=None)) for p, n, t in want}


def test_phrase_index_stores_a_common_word_once(spark):
    texts = [f"a b  a b a c{i % 3}" for i in range(300)] + ["", " "]
    lines = spark.createDataFrame([("t", 0, i, i, t) for i, t in enumerate(texts)], "topic string, partition int, offset long, ts long, value string")
    index = phrases.word_positions(lines.coalesce(1), 3).union(phrases.word_positions(lines.coalesce(1).limit(2), 4))
    assert index.count() == 2 + 3 + 1 + 2 + 2 + 1  # different words of each micro-batch, and its lines' starts
    searches = spark.createDataFrame([("b a c1",), ("a b a b a c2",), ("c1 a",), ("a b",)], "value string")
    got = {(r.phrase, r.lines, r.last_ts) for r in phrases.search(index, searches).collect()}
    assert got == {("b a c1", 101, 298), ("a b a b a c2", 100, 299), ("c1 a", 0, None), ("a b", 302, 299)}


def test_phrases_of_common_words(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(200)]
    lines = spark.createDataFrame([("t", 0, i, i, t) for i, t in enumerate(texts)], "topic string, partition int, offset long, ts long, value string")
    searches = [" ".join(rng.choices("abcd", k=rng.randint(0, 5))) for _ in range(150)]
    got = phrases.search(phrases.word_positions(lines), spark.createDataFrame([(f" {s}  ",) for s in searches], "value string"))
    want = {(s, sum(f" {s} " in f" {t} " for t in texts)) for s in searches if s}
    assert {(r.phrase, r.lines) for r in got.collect()} == want


def cheapest(counts: list[int], cost: int, least: int) -> list[int]:
    def cuts(start):
        yield [start]
        for after in range(start + least, len(counts) - least + 1):
            for rest in cuts(after):
                yield [start, *rest]

    def price(starts):
        parts = [counts[a:b] for a, b in pairwise([*starts, len(counts)])]
        return sum(abs(n - median(p)) for p in parts for n in p) + cost * len(parts), len(parts), starts

    return min(cuts(0), key=price)


def test_periods_equal_trying_all_cuts():
    rng = random.Random(8)
    for _ in range(300):
        counts = [max(0, rng.choice([0, 3, 9]) + rng.randint(-1, 1)) for _ in range(rng.randint(1, 14))]
        counts = sorted(counts) if rng.random() < .3 else counts
        cost, least = rng.choice([0, 1, 3, 8]), rng.randint(1, 4)
        assert level_periods(np.array(counts), cost, least) == cheapest(counts, cost, least)


def test_volume_shifts(spark, root):
    rows = Tr.volume_shifts(spark, root).collect()
    minutes = Tr.minute_counts(spark, root).groupBy("messageType").agg(F.sum("n")).collect()
    assert {r.messageType for r in rows} == {r.messageType for r in minutes}
    by_type = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.from_s):
        by_type[r.messageType].append(r)
    assert len({(p[0].from_s, p[-1].to_s) for p in by_type.values()}) == 1
    for periods in by_type.values():
        assert periods[0].change is None
        for a, b in pairwise(periods):
            assert a.to_s == b.from_s and b.change == b.level - a.level and b.to_s - b.from_s >= 3600


def test_a_lasting_change_is_found_and_a_spike_is_not():
    rng = np.random.default_rng(1)
    counts = rng.poisson(20, 3000)
    counts[1200:] += 15
    counts[500:505] += 300
    starts = level_periods(counts, 20 * 3, 60)
    assert len(starts) == 2 and abs(starts[1] - 1200) < 5
