"""Near-duplicate classes and links against all pairs compared by force."""

import random

from eddy.llm import near_duplicates as nd

from .conftest import prose


def by_force(rows, words=5, threshold=0.8):
    """Class and number of links of each doc_id."""
    sets, plain = {}, {}
    for i, text in rows:
        w = (text or "").split()
        plain[i], sets[i] = " ".join(w), {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root, links = {i: i for i in sets}, {i: set() for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and shared >= threshold * (len(sets[a]) + len(sets[b]) - shared):
                if plain[a] != plain[b]:
                    links[a].add(plain[b])
                    links[b].add(plain[a])
                x, y = root[a], root[b]
                root = {k: min(x, y) if v in (x, y) else v for k, v in root.items()}
    return {i: (root[i], len(links[i])) for i in sets}


def test_matches_all_pairs(spark, docs, no_docs):
    rng, rows = random.Random(4), []
    for family in range(12):
        words = prose(family, rng.choice([6, 40, 120])).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    for table in (spark.createDataFrame(rows, "doc_id long, text string"), docs.dropDuplicates(["doc_id"])):
        want = by_force([(r.doc_id, r.text) for r in table.collect()])
        assert {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicates(table).collect()} == want
    assert nd.near_duplicates(no_docs).count() == 0


def test_large_groups_split_into_cells(spark, monkeypatch):
    words, rng, rows = prose(1, 200).split(), random.Random(5), []
    for i in range(120):
        copy = list(words)
        copy[rng.randrange(200)] = f"w{i}"
        rows.append((i, " ".join(copy)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for name, most in (("likely_families", 20), ("verified_links", 5000)):
        whole = getattr(nd, name)
        monkeypatch.setattr(nd, name, lambda *a, f=whole, m=most: f(*a, most=m))
    assert {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicates(table).collect()} == by_force(rows)


def test_pairs_whose_family_has_empty_chunks_count_once(spark):
    rows = []
    for i in range(30):
        words = prose(i, 100).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words, "end"]))]
    texts = spark.createDataFrame([(i // 2, i, len(t.split()) - 4, t) for i, t in rows], "family long, rep long, grams long, text string")
    links = nd.verified_links(texts, 5, 0.8, most=120).groupBy("rep").sum("links").collect()
    assert sorted(map(tuple, links)) == [(i, 1) for i, _ in rows]


def test_many_short_texts_split_into_cells(spark):
    # One template with a changing word: few n-grams, but every text is linked with all others.
    words = prose(1, 50).split()
    rows = [(0, i, 46, " ".join([*words[:-1], f"w{i}"])) for i in range(200)]
    texts = spark.createDataFrame(rows, "family long, rep long, grams long, text string")
    links = nd.verified_links(texts, 5, 0.8, most_texts=20)
    assert links.groupBy("rep").count().where("count < 10").count() == 0
    assert {r[1] for r in links.groupBy("rep").sum("links").collect()} == {199}


def test_chains_become_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.id: r.root for r in nd.connected(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}
