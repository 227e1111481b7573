"""Mixing, toxicity, main text, vector search and the whole pipeline."""

import os
import random
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import exact_search, graph_search, mixing, packing, toxicity
from eddy.llm.tokens import checksum
from eddy.llm.vectors import usable_vectors

from .conftest import prose


def test_mix_meets_targets(spark, docs, no_docs):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), None if i % 9 == 0 else f"s{min(i % 14, 6)}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table, shard_words=5000).collect()
    size, source = {i: len(t.split()) for i, t, _ in rows}, {i: s for i, _, s in rows}
    totals = {s: sum(size[i] for i in size if source[i] == s) for s in set(source.values())}
    assert all(r.size == size[r.doc_id] and r.source_size == totals[source[r.doc_id]] for r in got)
    targets = {source[r.doc_id]: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(totals.values()))
    for s, target in targets.items():
        assert target <= 2 * totals[s] + 1e-6
        assert sum(r.taken for r in got if source[r.doc_id] == s) == pytest.approx(target, abs=80)
    free = {s: t / (5, 2, 1)[sorted(targets, key=lambda x: (x is None, x)).index(s) % 3] for s, t in targets.items() if t < 2 * totals[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(r.taken == r.size * len(r.shards) <= 2 * r.size for r in got)
    shards = {x for r in got for x in r.shards}
    assert len(shards) > 10 and sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(table, shard_words=5000).collect()), key=str)
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(no_docs).count() == 0
    mixture = mixing.mix(docs.dropDuplicates(["doc_id"]))
    out = mixing.mixed_documents(docs.dropDuplicates(["doc_id"]), mixture)
    assert out.columns == docs.columns and out.count() == sum(len(r.shards) for r in mixture.collect())


def test_mixed_takes_rows_with_missing_and_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else i // 6, f"t{i} " + "w " * 9, "a") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = {r.text: r["count"] for r in mixing.mixed(table).groupBy("text").count().collect()}
    # One source at one and a half times its size: every row once, half of them twice.
    assert set(counts) == {t for _, t, _ in rows} and max(counts.values()) == 2 and sum(counts.values()) == 450


def test_near_duplicate_stage_keeps_one_of_repeated_rows(spark):
    import corpus_pipeline

    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (1, prose(2, 50)), (2, prose(1, 50)), (3, prose(3, 50)), (None, "x"), (None, "x"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted({rows[i] for i in (0, 2, 4, 5, 7)}, key=str)


def test_split_keeps_quotas_exact(spark):
    quotas = spark.createDataFrame([(0, 70), (1, 0), (2, 31)], "source_index int, n long")
    rows = mixing.split_quotas(quotas, 5, 3).collect()
    assert {s: sum(r.n for r in rows if r.source_index == s) for s in range(3)} == {0: 70, 1: 0, 2: 31}
    shards = [sum(r.n for r in rows if r.shard == s) for s in range(5)]
    assert sum(shards) == 101 and max(shards) - min(shards) <= 2


def test_toxicity_on_held_out_documents(spark, docs, no_docs):
    # "grobu" and its endings stand for insults in these made-up texts.
    rng, rows = random.Random(3), []
    for i in range(600):
        words, toxic = prose(i + 100, 50).split(), i % 5 == 2
        if toxic:
            for _ in range(3):
                words[rng.randrange(50)] = "grobu" + rng.choice(["", "ka", "los", "tun"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    held = [(r.predicted, rows[r.doc_id][2]) for r in got if r.held_out]
    assert len(held) > 80 and sum(a == b for a, b in held) >= 0.97 * len(held)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_toxicity(no_docs, labels).count() == 0
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


@pytest.mark.parametrize("doc_id", ["if(id % 2 = 0, null, id)", "if(id % 2 = 0, 7, id)"])
def test_mix_meets_targets_with_missing_and_repeated_ids(spark, doc_id):
    docs = spark.range(4000).selectExpr(f"{doc_id} as doc_id", "repeat('w ', int(1 + id % 37)) || id as text",
                                        "array('a', 'b', 'c')[int(id % 3)] as source", "id as _key", "id as _row", "id as _shard")
    docs.write.mode("overwrite").parquet(path := tempfile.mkdtemp(prefix="eddy-case-") + "/documents.parquet")
    mixed = mixing.source_mix(spark, os.path.dirname(path))
    for r in mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.01 * r.target
    assert mixing.mixed(docs).columns == docs.columns


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(400, 8)), np.tile(rng.normal(size=(1, 8)), (60, 1))]).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [None] * 8), (1040, [float("nan")] * 8), (1060, []), (1080, [0.0] * 8)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), x


def test_exact_search_matches_brute_force(vectors):
    table, x = vectors
    x, want = np.floor(64 * x), set()
    ids = np.arange(len(x))
    x, ids = np.concatenate([x, np.zeros((1, 8))]), np.append(ids, 1080)
    for i in range(len(ids)):
        if ids[i] % 20 == 0:
            s = x @ x[i]
            order = [j for j in np.lexsort((ids, -s)) if j != i][:20]
            want |= {(int(ids[i]), n + 1, int(ids[j]), s[j]) for n, j in enumerate(order)}
    usable = usable_vectors(table, lambda v: np.floor(64 * v))
    assert set(map(tuple, exact_search.nearest_by_product(usable, 20, 20, pivots=16).collect())) == want
    assert exact_search.nearest_by_product(usable.limit(0), 20, 20).count() == 0


def test_graph_search_recall(vectors):
    table, x = vectors
    unit, want = x / np.linalg.norm(x, axis=1)[:, None], {}
    for i in range(0, len(x), 50):
        s = unit @ unit[i]
        want[i] = sorted((-round(v, 9), j) for j, v in enumerate(s) if j != i)[:5]
    usable = usable_vectors(table, lambda v: v if v.any() else None)
    got = graph_search.nearest_by_cosine(usable, 50, 5, shard=200).collect()
    assert len(got) == 5 * len(want)
    hits = sum((-round(r.score, 9), r.vec_id) in want[r.query_id] for r in got)
    assert hits >= 0.9 * len(got)
    assert graph_search.nearest_by_cosine(usable.limit(0), 50, 5).count() == 0


def test_pipeline_stages(spark):
    import corpus_pipeline

    root, docs = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), None
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns, name
        docs = corpus_pipeline.stored(out, "stage-test")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0.7 * sizes[0]
    assert docs.where("text like '%token = %'").count() == 0
    packed = corpus_pipeline.run(spark, root)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    assert all(len(r.ids) == r.length and checksum(struct.pack(f"<{r.length}I", *r.ids)) == r.ids_crc32 for r in packed.collect())
    assert packing.joined_sequences(packed).selectExpr("sum(size(ids))").first()[0] == packed.selectExpr("sum(length)").first()[0]
