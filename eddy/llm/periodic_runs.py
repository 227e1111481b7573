"""Find stretches of text that repeat with a period: looping generator output, copied rows, stuck templates.

A run is a stretch of words in which each word equals the one a period
later, at least three periods and 24 words long, and as long as possible.
Two copies of a run, one period apart, overlap in 16 words or more, and in
more than the period itself when that is longer. So grams of 16 words are
indexed, then of 32, 64 and so on; each length finds the periods up to
itself and above half of it. Within a run, the next place of such a gram is
exactly one period on, so neighbouring occurrences are all the seeds needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, whole_text

SHORTEST = 24
TIMES = 3
SEED = 16  # the fewest words that a run shares with itself one period later: 24 - 8, or 2 * 8

Run = tuple[int, int, int]


def _doubled(grams: np.ndarray, size: int) -> np.ndarray:
    """Names of all grams of ``2 * size`` words from those of ``size``."""
    mixed = grams[:-size] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9) + grams[size:]


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements ``a`` and ``b`` share, looking no further than needed."""
    at, size, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = a[at:min(at + size, end)] != b[at:min(at + size, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return end


def find_runs(words: list) -> list[Run]:
    """All runs of a sequence of words as (start, length, period), by start, then period."""
    n, found = len(words), []
    if n < SHORTEST:
        return found
    ids = np.fromiter(map({w: i for i, w in enumerate(words)}.__getitem__, words), "u8", n)
    grams, size, least = ids, 1, 0
    while size < SEED:
        grams, size = _doubled(grams, size), 2 * size
    while len(grams) > 1:
        ordered = np.sort(grams)
        if not (ordered[1:] == ordered[:-1]).any():
            break  # longer grams don't repeat either
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        starts, lags = order[:-1][again], np.diff(order)[again]
        fits = (lags > least) & (lags <= size)
        starts, lags = starts[fits], lags[fits]
        by_lag = np.lexsort((starts, lags))
        starts, lags = starts[by_lag], lags[by_lag]
        new = np.ones(len(starts), bool)  # seeds next to each other on a diagonal lie in the same stretch
        new[1:] = (np.diff(starts) != 1) | (np.diff(lags) != 0)
        covered: dict[int, int] = {}  # how far each lag has been extended
        for start, lag in zip(starts[new].tolist(), lags[new].tolist()):
            if start < covered.get(lag, 0):
                continue
            end = start + _equal(ids[start:], ids[start + lag:])
            start -= _equal(ids[:start][::-1], ids[:start + lag][::-1])
            covered[lag] = end
            if end + lag - start >= max(SHORTEST, TIMES * lag):
                found.append((start, end + lag - start, lag))
        if len(grams) <= size:
            break
        grams, size, least = _doubled(grams, size), 2 * size, size
    return sorted(found, key=lambda r: (r[0], r[2]))


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most repeats; ties go to the smallest start, then period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def collapsed(words: list, runs: list[Run]) -> list:
    """The words without what repeats: of each run, only the first period stays."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, "i8")
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(depth.cumsum()[:-1] == 0).tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its runs, the strongest one, and the text with every run collapsed to one period.

    Words are what ASCII white space separates, and come back joined by
    single spaces. A null or empty text has no runs and an empty text; rows
    that repeat a doc_id, or have none, each give a row of their own.
    """
    def scan(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            words = text.encode().split()  # bytes split at ASCII white space only
            runs = find_runs(words)
            yield doc_id, runs, strongest(runs), b" ".join(collapsed(words, runs))

    run = "struct<start: long, length: long, period: long>"
    return map_rows(docs.select(F.col("doc_id").cast("long"), whole_text()), scan,
                    f"doc_id long, runs array<{run}>, strongest {run}, text string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    return periodic_runs(docs).selectExpr(
        "doc_id", "cast(size(runs) as long) as n_runs", "strongest.start", "strongest.length", "strongest.period",
        "1000 * strongest.length div strongest.period as exponent_milli",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256) as runs_sha256",
        "sha2(text, 256) as collapsed_sha256")
