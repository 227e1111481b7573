"""Removed passages against a search through all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eddy.llm import repeated_passages
from eddy.llm.fm_index import PassageIndex, WaveletTree
from eddy.llm.repeated_passages import without_repeats


def kept(docs: list[tuple[int, str | None]]) -> list[tuple]:
    """doc_id, words, removed words and text, from the definition."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first: dict[tuple, int] = {}
    for i, w in words:
        for s in range(len(w) - 49):
            first[key] = min(first.get(key := tuple(w[s:s + 50]), i), i)
    out = []
    for i, w in words:
        gone = {x for s in range(len(w) - 49) if first[tuple(w[s:s + 50])] < i for x in range(s, s + 50)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


@pytest.fixture(scope="module")
def sharing():
    """Documents that hold whole, cut and changed copies of common passages and of each other."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdef", k=3)) for _ in range(400)]
    passages = [rng.choices(vocabulary, k=n) for n in (50, 51, 60, 75, 120, 200, 49)]
    docs: dict[int, str] = {}
    for _ in range(500):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            part = list(passages[min(6, int(rng.expovariate(.5)))])
            if docs and rng.random() < .1:
                part = rng.choice(list(docs.values())).split() or part
            if rng.random() < .2:
                part[rng.randrange(len(part))] = "odd"
            words += part + rng.choices(vocabulary, k=rng.choice([0, 1, 2, 30]))
        docs[rng.randint(0, 10**6)] = " \t".join(words)
    return list(docs.items())


@pytest.mark.parametrize("shard", [4096, 40])
def test_equals_comparing_all_windows(spark, sharing, monkeypatch, shard):
    """With small shards, common anchors are dealt to several and their windows meet across them."""
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    found = without_repeats(spark.createDataFrame(sharing, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == kept(sharing)


def test_odd_rows(spark, docs, no_docs):
    found = without_repeats(docs).collect()
    assert len(found) == docs.count()
    removed = {r.doc_id: r.n_removed for r in found}
    assert removed[3] == removed[5] == 0  # a repeated row isn't earlier than itself
    assert removed[34] == 60 and removed[35] == 59
    assert removed[30] == removed[31] == 0
    assert without_repeats(no_docs).count() == 0
    text = " ".join(map(str, range(60)))
    unnamed = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text + " x"), (9, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(unnamed).collect()) == [(0, 0), (0, 0), (4, 0), (4, 0), (9, 60)]


def test_wavelet_tree_counts():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 37, 1000)
    tree = WaveletTree(symbols)
    wanted, ends = rng.integers(0, 37, 200) % (symbols.max() + 1), rng.integers(0, 1001, 200)
    assert tree.count(wanted, ends).tolist() == [int((symbols[:e] == s).sum()) for s, e in zip(wanted, ends)]


def test_index_names_the_earliest_owner():
    texts = [np.array(t) for t in ([1, 2, 3, 4], [9, 1, 2, 3], [2, 3, 4, 1, 2, 3])]
    index = PassageIndex(texts, np.array([7, 5, 6]), 3)
    none = np.iinfo("i8").max
    assert index.earliest().tolist() == [5, 6, none, none, none, 5, 5, none, none, none, 6, 6, 6, 5, none, none, none]
