"""Periodic runs against a search that tries every period. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

from eddy.llm.periodic_runs import collapsed, find_runs, periodic_runs, run_summary, strongest


def every_run(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(24, 3 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_equals_trying_every_period():
    rng = random.Random(1)
    for _ in range(300):
        words, n = [], rng.randint(0, 260)
        while len(words) < n:
            part = rng.choices("ab" if rng.random() < .5 else "abcdef", k=rng.choice([1, 2, 3, 8, 9, 15, 16, 17, 31, 33, 40]))
            words += (part * rng.choice([1, 2, 3, 4, 9]))[:rng.randint(1, 150)]
        assert find_runs(words) == every_run(words)


def test_shortest_runs():
    assert find_runs(["a"] * 23) == []
    assert find_runs(["a"] * 24) == [(0, 24, 1)]
    nine = list("abcdefghi")
    assert find_runs(nine * 2 + nine[:8]) == []
    assert find_runs(["x", *nine * 3, "y"]) == [(1, 27, 9)]


def test_strongest_run_and_collapsed_text():
    runs = [(0, 24, 8), (40, 30, 10), (80, 24, 8)]
    assert strongest(runs) == (0, 24, 8)
    assert strongest([]) is None
    words = ["x", *"ab" * 20, "y"]
    assert collapsed(words, find_runs(words)) == ["x", "a", "b", "y"]


def test_long_repetitive_text_takes_little_time():
    began = time.process_time()
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert find_runs([i % 7777 for i in range(300_000)]) == [(0, 300_000, 7777)]
    assert time.process_time() - began < 20


def test_odd_rows(docs, no_docs):
    found = periodic_runs(docs).collect()
    assert len(found) == docs.count()
    assert {r.text for r in found if r.doc_id in (30, 31, 32)} == {""}
    assert all(r.runs == [] and r.strongest is None for r in found)
    assert periodic_runs(no_docs).count() == 0


def test_summary(spark):
    rows = spark.createDataFrame([(1, "a b  " * 12), (2, None), (None, "a b")], "doc_id long, text string")
    found = {r.doc_id: r for r in run_summary(rows).collect()}
    assert found[1][1:6] == (1, 0, 24, 2, 12_000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert found[2].runs_sha256 == found[2].collapsed_sha256 == found[None].runs_sha256
