"""Token ids equal the tokenizer's own, in memory, in files and in packed sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eddy.llm import packing, token_files
from eddy.llm.tokens import TextEncoder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def own_ids(name, text, end):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    encoder, rng = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "\0", "The", "the", "É", "ét", "'s", "!", "...", "12", "中", "😀", "Σς", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)] + ["", "a ", " a"]
    for text, ids in zip(texts, encoder.encode(texts, 7)):
        whole = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*whole, 7], repr(text)


def test_files_hold_every_document_in_order(spark, docs, no_docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[1])
    token_files.write_token_files(docs, f"{scratch_dir}/ids", path, 1)
    files = token_files.read_token_files(spark, f"{scratch_dir}/ids")
    got, at = sorted(map(tuple, token_files.token_digests(files).collect())), 0
    for row, r in zip(got, sorted(docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = own_ids(FILES[1], r.text, 1)
        assert row == (r.doc_id, at, len(ids), crc(ids))
        at += len(ids)
    assert files.where("doc_id = 33").first()["ids"] == own_ids(FILES[1], "one", 1)
    token_files.write_token_files(no_docs, f"{scratch_dir}/none", path, 1)
    assert token_files.token_digests(token_files.read_token_files(spark, f"{scratch_dir}/none")).count() == 0


def test_packed_sequences_give_documents_back(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    pieces = packing.cut_pieces(docs.dropDuplicates(["doc_id"]), path, 2, 256, with_ids=True)
    packed = packing.pack(pieces, 256)
    rows, whole = packed.collect(), {r.sequence_id: r.ids for r in packing.joined_sequences(packed).collect()}
    assert all(len(ids) <= 256 for ids in whole.values())
    assert sum(map(len, whole.values())) == sum(r.length for r in rows)
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        found.setdefault(r.doc_id, []).extend(whole[r.sequence_id][r.offset:r.offset + r.length])
        assert r.length == 256 or r.piece == 0
    assert found == {r.doc_id: own_ids(FILES[0], r.text, 2) for r in docs.collect()}
    assert packing.pack(packing.cut_pieces(no_docs, path, 2, 256), 256).count() == 0


def test_plan_is_near_the_lower_bound():
    rng = random.Random(2)
    for size in (10, 64, 1024):
        counts = {}
        for _ in range(3000):
            n = min(size, 1 + int(rng.expovariate(3 / size)))
            counts[n] = counts.get(n, 0) + 1
        plan = packing.plan_sequences(counts, size)
        spans = {}
        for k, n in counts.items():
            places = [p for p in plan if p.length == k]
            for rank in range(n):
                p = [p for p in places if p.first <= rank][-1]
                copy, slot = divmod(rank - p.first, p.each)
                spans.setdefault(p.sequence + copy, []).append((p.offset + slot * k, k))
        for parts in spans.values():
            ends = 0
            for offset, k in sorted(parts):
                assert offset == ends
                ends += k
            assert ends <= size
        assert len(spans) <= -(-sum(k * n for k, n in counts.items()) // size) * 1.01 + 1


def test_fullest_combination_matches_brute_force():
    from itertools import combinations

    rng = random.Random(3)
    for _ in range(200):
        items, room = [rng.randint(1, 20) for _ in range(8)], rng.randint(1, 60)
        best = max(sum(c) for n in range(9) for c in combinations(items, n) if sum(c) <= room)
        assert sum(packing.fullest({k: items.count(k) for k in items}, room)) == best
