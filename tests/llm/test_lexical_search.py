"""Ranked search against the scores worked out one by one. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from eddy.llm import lexical_search
from eddy.llm.lexical_search import item_blocks, search, terms


def ranked(docs: list, items: list, k: int = 10) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scores.append((-score, i))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    vocabulary = [f"w{int(rng.expovariate(.05))}" for _ in range(300)]
    make = lambda n: " ".join(rng.choices(vocabulary, k=rng.randint(0, n)))
    docs = [(i, make(40)) for i in range(300)]
    docs += [(i + 300, t) for i, t in docs[:60]]  # ties
    rng.shuffle(docs)
    return docs, [(i, make(12)) for i in range(30)]


@pytest.mark.parametrize("tile", [2048, 3])
def test_equals_scoring_one_by_one(spark, texts, monkeypatch, tile):
    monkeypatch.setattr(lexical_search, "TERMS", tile)
    monkeypatch.setattr(lexical_search, "DOCS", 50 * tile)
    docs, items = texts
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items)


def test_terms():
    assert terms("Éa-B2_ß\u00a0Ü ÄX") == ["Éa".encode(), b"b2", "ß\u00a0Ü".encode(), "Äx".encode()]
    assert terms(None) == terms(" .-") == []


def test_blocks_hold_every_item_once(spark, texts):
    items = spark.createDataFrame([*texts[1], (99, None)], "item_id long, text string")
    blocks = list(item_blocks(items, most_items=7, most_terms=40))
    assert max(map(len, blocks)) <= 7
    assert sorted(i for b in blocks for i, _ in b) == [i for i, t in texts[1] if t]


def test_odd_rows(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one END"), (1, "one"), (2, None), (3, "nowhere")], "item_id long, text string")
    found = sorted(map(tuple, search(docs, items).select("item_id", "rank", "doc_id").collect()))
    assert found == [(1, 1, 33), (1, 1, 33), (1, 2, 35)]
    assert search(no_docs, items).count() == 0
    assert search(docs, items.where("item_id = 2")).count() == 0
    unnamed = spark.createDataFrame([(None, "one"), (8, "one"), (8, "one")], "doc_id long, text string")
    assert [r.doc_id for r in search(unnamed, items.where("text = 'one'")).orderBy("rank").collect()] == [8, 8, None]
