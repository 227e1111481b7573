"""Find credentials in texts.

Fixed formats come from patterns. Values that stand in other credential
contexts ("passphrase: ...") are judged by how many guesses they would take:
a dynamic program finds the cheapest way to build the value from common
words, dates, repeats, keyboard walks and single characters.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, whole_text
from eddy.sources.tables import read_table

KINDS = ("assign", "access", "hex", "value")
# Eight random digits take 26.6 bits; words, dates and keyboard walks alone take less than 25.
MIN_BITS = 26

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Names that introduce a credential, at the end of what stands before a separator. Short ones need a word's start,
# which an underscore or a change of case gives as well.
_NAME = re.compile(r"""(?:(?ai:password|passwd|passphrase|passcode|secret|token|api[_-]?key|credentials?)
    |(?:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))(?ai:pass|pwd|auth|authorization|bearer|login|signature
    |(?:private|access|client|secret|signing|encryption)[_-]?key))[0-9]*["']?\x20*\Z""", re.X)
_SEPARATOR = re.compile(r"[:=]+>?")
# A value ends before a separator with another name, as in "a=b;c=d".
_VALUE = re.compile(r"""\x20*["']?(?:(?ai:bearer|basic|token)\x20+)?((?:(?![;,&|]["']?[A-Za-z_][\w.-]{0,60}["']?[:=])[!#-&(-~]){8,})""", re.A)
_BEARER = re.compile(r"(?ai:\bbearer)\x20+(?=[!#-&(-~]{8})")

# Words people put into passwords, most common first.
COMMON_WORDS = (
    "password pass admin login welcome letmein secret master user test guest root love you the my monkey dragon "
    "sunshine princess football baseball soccer hockey shadow killer summer winter spring autumn monday friday "
    "hello freedom computer internet system server office company access default change example sample dummy "
    "super hunter ranger batman superman starwars money flower angel cookie pepper ginger orange purple silver "
    "golden black white green blue red tiger eagle lion bear horse mother father family jesus heaven london paris "
    "berlin madrid america canada mustang harley yankees cowboys michael jordan jennifer thomas robert daniel "
    "jessica ashley andrew charlie george none null true false value string token key changeme placeholder"
).split()
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEY = {c: (r, i) for r, row in enumerate(_ROWS) for i, c in enumerate(row)}
_TIME = r"[0-2]\d:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?Z?"
_DATE = re.compile(r"(?:(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   rf"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d)(?:T{_TIME})?|{_TIME}")
_LETTERS = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")
# Pairs of letters that make up most of written words, and seldom follow each other by chance.
_PAIRS = frozenset((
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea "
    "ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh "
    "ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op "
    "wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da yo cr cl du ga qu ue ff "
    "ba ey ls va um pp ua up lu go ht ru ug ds lt pi rc rr eg au ck ew mu br bi pt ak pu ui rg ib tl ny ki rk ys ob mm fu ph og ms "
    "ye ud mb ip ub oi rl gu dr hr cc tw ft wn nu af hu nn eo vo rv nf xp gn sm fl iz ok nl my gl aw ju oa eq sy sl").split())


def _next_to(a: str, b: str) -> bool:
    """Keys side by side, or touching on neighbouring rows."""
    if a not in _KEY or b not in _KEY:
        return False
    (r, i), (s, j) = _KEY[a], _KEY[b]
    return (r == s and abs(i - j) == 1) or (abs(r - s) == 1 and abs(i - j) <= 1)


def _wordlike(part: str) -> bool:
    """Whether nearly all of its letter pairs are common in words."""
    low = part.lower()
    return sum(a + b in _PAIRS for a, b in zip(low, low[1:])) >= 0.8 * (len(low) - 1)


def _ranks(words: Iterable[str]) -> dict[str, int]:
    return {w: i + 1 for i, w in reversed(list(enumerate(words)))}


_COMMON = _ranks(COMMON_WORDS)


def guess_bits(value: str, words: Iterable[str] | None = None, enough: float = math.inf) -> float:
    """Log2 of the guesses that the cheapest description of ``value`` takes; 0 for an empty value.

    Once it is sure to reach ``enough``, the rest of a long value isn't looked at.
    """
    rank = _COMMON if words is None else _ranks(words)
    longest, low, n = max(map(len, rank), default=0), value.lower(), len(value)
    cost = [0.0] + [math.inf] * n

    def offer(end: int, bits: float) -> None:
        cost[end] = min(cost[end], bits)

    run = walk = 0  # how far the repeat or keyboard walk that covers a position goes
    for i, c in enumerate(value):
        # Whatever follows starts from one of the places reached so far.
        if i >= 16 and i & (i - 1) == 0 and (least := min(cost[i:])) >= enough:
            return least
        here = cost[i] + 1  # each part also says what kind it is
        offer(i + 1, cost[i] + (3.33 if c.isdigit() else 4.7 if c.isalpha() else 5.1))
        run, walk = max(run, i + 1), max(walk, i + 1)
        while run < n and value[run] == value[run - 1]:
            run += 1
        while walk < n and _next_to(low[walk - 1], low[walk]):
            walk += 1
        if run - i >= 3:
            offer(run, here + 6.6 + math.log2(run - i))
        if walk - i >= 3:
            offer(walk, here + 5.6 + 1.5 * math.log2(walk - i))
        for size in range(2, min(longest, n - i) + 1):
            if (r := rank.get(low[i:i + size])) is not None:
                offer(i + size, here + math.log2(r + 1) + (value[i:i + size] != low[i:i + size]))
        if (i == 0 or not value[i - 1].isalpha() or c.isupper() and value[i - 1].islower()) and (m := _LETTERS.match(value, i)):
            if _wordlike(m[0]):
                offer(m.end(), here + 17)
        if c.isdigit() and (m := _DATE.match(value, i)):
            offer(m.end(), here + 15)
    return cost[n]


def _introduced(text: str) -> list[int]:
    """Where a value may start that a credential's name or ``Bearer`` introduces."""
    found = [m.end() for m in _SEPARATOR.finditer(text) if _NAME.search(text, max(0, m.start() - 40), m.start())]
    return sorted(found + [m.end() for m in _BEARER.finditer(text)])


def _values(text: str, known: list[tuple[int, int, str]], min_bits: float) -> Iterator[tuple[int, int, str]]:
    """Hard-to-guess values in credential contexts, except those that lie in a known span up to their end.

    What starts inside a value that was settled ends with it, so it isn't
    looked at again: a text takes time in proportion to its length.
    """
    known = sorted(known)
    starts, reach, settled = [s[0] for s in known], [*accumulate((s[1] for s in known), max)], 0
    for at in _introduced(text):
        if at < settled or not (value := _VALUE.match(text, at)) or value.start(1) < settled:
            continue
        start, end = value.span(1)
        end = start + len(text[start:end].rstrip(",;)]}>"))
        before = bisect_left(starts, end)
        if before and reach[before - 1] >= end:
            settled = end
        elif end - start >= 8 and guess_bits(text[start:end], enough=min_bits) >= min_bits:
            settled = end
            yield start, end, "value"


def find_secrets(text: str, min_bits: float = MIN_BITS) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in ``text``, by start, then kind in the order of ``KINDS``.

    A value that reaches past a secret of fixed format is reported too, so that no part of it is left.
    """
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted([*spans, *_values(text, spans, min_bits)], key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: Iterable[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, min_bits: float = MIN_BITS) -> DataFrame:
    """Per document: how many secrets of each kind it holds and where.

    ``base_sha256`` is a digest of the fixed-format spans, so runs can be
    compared without the positions. A null text counts as empty.
    """
    def scan(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            spans = find_secrets(text, min_bits)
            kinds = [s[2] for s in spans]
            base = written(s for s in spans if s[2] != "value")
            yield doc_id, *map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), written(spans)

    return map_rows(docs.select(F.col("doc_id").cast("long"), whole_text()), scan, "doc_id long, n_assign long, n_access long, "
                    "n_hex long, n_value long, base_sha256 string, spans string")


def mask_secrets(texts: Column, mark: str = "[secret]") -> Column:
    """The text column with every secret replaced by ``mark``; null stays null."""
    @F.pandas_udf("string")
    def masked(column):
        return column.map(lambda text: text if text is None else _masked(text, mark))

    return masked(texts)


def _masked(text: str, mark: str) -> str:
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return scan_secrets(read_table(spark, root, "documents"))
