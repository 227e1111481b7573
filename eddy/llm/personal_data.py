"""Find personal data in texts.

Addresses and numbers with a fixed form come from patterns. Others are found
by bootstrapping: the found entities are seeds, the two words before them
become lexical patterns, and pattern-instance graphs are scored in turns, so
that a context that nearly always introduces an identifier also reveals
identifiers of unknown form.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, stored, whole_text
from eddy.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "other")

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
# Quotes, brackets and the like separate words, and so do the signs between a name and its value.
_MARKS = "\"'`“”‘’«»()[]{}<>=:,;|"
_WORD = re.compile(rf"[^\s{re.escape(_MARKS)}]+")
_ENDS = ".!?*%#&$"


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_fixed(text: str) -> list[tuple[int, int, str]]:
    """Emails, IP addresses, card and phone numbers as (start, end, kind), by kind, then start."""
    spans, end = [], 0
    for m in _HOST.finditer(text):
        # The mailbox reaches back from the @; looking there keeps long texts linear.
        start = m.start()
        while start > end and text[start - 1] in _MAILBOX:
            start -= 1
        if start < m.start():
            spans.append((start, m.end(), "email"))
            end = m.end()
    if not _DIGITS.search(text):
        return spans
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.findall(m[0])) <= 15]
    return spans


def written(spans: Iterable[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _context(text: str, start: int) -> str | None:
    """The two words before ``start``."""
    words = _words(text[max(0, start - 120):start])[-2:]
    return " ".join(w for _, w in words).lower() if len(words) == 2 else None


def _words(text: str) -> list[tuple[int, str]]:
    """Place and text of each word, without marks at its end."""
    return [(m.start(), w) for m in _WORD.finditer(text) if (w := m[0].rstrip(_ENDS))]


def _plain_words(text: str) -> list[str]:
    """The same words without their places, which is several times faster."""
    for mark in _MARKS:
        if mark in text:
            text = text.replace(mark, " ")
    return [w for x in text.split() if (w := x.rstrip(_ENDS))]


def _contexts(text: str) -> Counter:
    """Every two neighbouring words that another word follows."""
    words = _plain_words(text.lower())
    return Counter(map(" ".join, zip(words, words[1:-1])))


def seed_patterns(docs: DataFrame, min_values: int, min_seeds: float) -> DataFrame:
    """All contexts that introduce at least ``min_values`` different seed entities, with all their ``uses``.

    Contexts that introduce a seed in less than ``min_seeds`` of their uses
    are ordinary phrases and left out.
    """
    def seeds(texts: list) -> Iterator[tuple]:
        for text in texts:
            for start, end, _ in find_fixed(text):
                if context := _context(text, start):
                    yield context, text[start:end]

    found = map_rows(docs.select("text"), seeds, "context string, value string").groupBy("context", "value").count()
    common = stored(found.groupBy("context").agg(F.count("*").alias("values"), F.sum("count").alias("seeds"))
                    .where(F.col("values") >= min_values), "seed-contexts")
    known = context_filter(common)

    def uses(texts: list) -> Iterator[tuple]:
        total: Counter = Counter()
        for text in texts:
            for context, n in _contexts(text).items():
                if known(context):
                    total[context] += n
        return iter(total.items())

    counts = map_rows(docs.select("text"), uses, "context string, n long").groupBy("context").agg(F.sum("n").alias("uses"))
    return common.join(counts, "context").where(F.col("seeds") >= min_seeds * F.col("uses")).select("context", "uses")


def context_filter(contexts: DataFrame) -> Callable[[str | None], bool]:
    """A test that every given context passes, and few others.

    It looks up a hash in a bitmap of at most 16 MB, however many contexts there are.
    """
    bits = min(27, max(20, (16 * contexts.count()).bit_length()))
    marks = bytearray(1 << bits - 3)
    hashed = contexts.select(F.expr(f"(crc32(context) & {(1 << bits) - 1}L) + 1").alias("h"))
    for part, bitmap in hashed.groupBy(F.expr("bitmap_bucket_number(h)")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(h))")).collect():
        marks[(part - 1) * len(bitmap):part * len(bitmap)] = bitmap
    marks, mask = bytes(marks), (1 << bits) - 1

    def passes(context: str | None) -> bool:
        h = zlib.crc32(context.encode()) & mask if context else 0
        return bool(context and marks[h >> 3] >> (h & 7) & 1)

    return passes


def pattern_instances(docs: DataFrame, known: Callable[[str | None], bool]) -> DataFrame:
    """What follows the contexts that pass ``known`` in all texts.

    One row per instance, an entity of fixed form or a single word:
    ``context``, ``value``, ``seed`` (it has a fixed form), ``doc_id``,
    ``start`` and ``end``.
    """
    def instances(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            if not any(map(known, _contexts(text))):
                continue
            fixed = sorted(find_fixed(text))
            starts, reach = [s[0] for s in fixed], [*accumulate((s[1] for s in fixed), max)]
            for start, end, _ in fixed:
                if known(context := _context(text, start)):
                    yield context, text[start:end], True, doc_id, start, end
            words = _words(text)
            for (_, a), (_, b), (start, word) in zip(words, words[1:], words[2:]):
                end = start + len(word)
                before = bisect_left(starts, end)
                if known(context := f"{a} {b}".lower()) and not (before and reach[before - 1] > start):
                    yield context, word, False, doc_id, start, end

    return map_rows(docs.select("doc_id", "text"), instances,
                    "context string, value string, seed boolean, doc_id long, start long, end long")


def value_uses(docs: DataFrame, known: Callable[[str | None], bool]) -> DataFrame:
    """How often the words that pass ``known`` stand anywhere in the texts: value and uses."""
    def count(texts: list) -> Iterator[tuple]:
        found: Counter = Counter()
        for text in texts:
            found.update(_plain_words(text))
        return ((w, n) for w, n in found.items() if known(w))

    return map_rows(docs.select("text"), count, "value string, n long").groupBy("value").agg(F.sum("n").alias("everywhere"))


def discover(docs: DataFrame, rounds: int = 3, min_score: float = 0.8, min_values: int = 5, min_seeds: float = 0.1,
             min_share: float = 0.2) -> DataFrame:
    """Identifiers of no fixed form that stand in contexts of seed entities: doc_id, start and end.

    A pattern's score is the share of its uses that introduce identifiers,
    each counted with its own score. An instance's score is that of its best
    pattern, lowered if less than ``min_share`` of all its uses in the corpus
    follow a pattern, as with ordinary words. Seeds keep score 1.
    """
    patterns = stored(seed_patterns(docs, min_values, min_seeds), "seed-patterns")
    # The filters let a few others pass; they end here.
    found = stored(pattern_instances(docs, context_filter(patterns)).join(patterns, "context"), "pattern-instances")
    after = found.where("not seed").groupBy("value").agg(F.count("*").alias("after"))
    everywhere = value_uses(docs, context_filter(after.select(F.col("value").alias("context"))))
    shares = after.join(everywhere, "value").select("value", (F.col("after") / F.col("everywhere") / min_share).alias("share"))
    edges = stored(found.groupBy("context", "value", "seed", "uses").count().join(shares, "value", "left"), "pattern-graph")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        contexts = scored.groupBy("context").agg((F.sum(F.col("count") * F.col("score")) / F.max("uses")).alias("pattern_score"))
        values = edges.join(contexts, "context").groupBy("value").agg(F.max("pattern_score").alias("best"))
        scored = edges.join(values, "value").withColumn("score", F.expr("if(seed, 1D, best * least(share, 1D))")).drop("best")
        scored = stored(scored, "scored-instances")
    sure = scored.where(f"not seed and score >= {min_score}").select("value").distinct()
    return found.where("not seed").join(sure, "value", "left_semi").select("doc_id", "start", "end").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: how many entities of each kind its text holds and where.

    ``other`` counts what only its context gave away. ``base_sha256`` is a
    digest of the fixed-form spans, so runs can be compared without the
    positions. A null text counts as empty; rows without a doc_id, or that
    repeat one, are searched like others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text())
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))  # rows alike in both have the same spans

    def scan(ids: list, texts: list, rows: list) -> Iterator[tuple]:
        for doc_id, text, row in zip(ids, texts, rows):
            spans = find_fixed(text)
            kinds, base = [s[2] for s in spans], written(spans)
            yield doc_id, row, *map(kinds.count, KINDS[:4]), hashlib.sha256(base.encode()).hexdigest(), base

    fixed = map_rows(texts, scan, "doc_id long, row long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string")
    more = discover(texts.select(F.col("row").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row")).agg(
        F.count("*").alias("n_other"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    return fixed.join(more, "row", "left").selectExpr(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "coalesce(n_other, 0L) as n_other", "base_sha256",
        "concat_ws(',', nullif(base, ''), transform(found, s -> concat('other:', s.start, ':', s.end))) as spans")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole text of every document."""
    return find_personal_data(read_table(spark, root, "documents"))
