"""Score texts for toxicity with one language model per class.

Two character-level Kneser-Ney models, of toxic and of ordinary texts, share
their backoff counts, so a spelling that is rare in one class isn't taken for
unlikely. A text is judged by the difference of its length-normalised
log-likelihoods, as a whole and in its most toxic words, since a few words in
a long text can make it toxic. How much each counts is fitted on labelled
texts that the models haven't seen. Characters rather than words let inflected
and compound forms count as what they are.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import map_rows, whole_text
from eddy.sources.tables import read_table

ORDER = 4  # characters of context
DISCOUNT = 0.75
_WORD = re.compile(r"[^\W\d_]+")


def windows(word: str) -> list[str]:
    """Each character of the marked word with the context before it."""
    marked = f"^{word}$"
    return [marked[max(0, i - ORDER):i + 1] for i in range(1, len(marked))]


class ClassModels:
    """Log-likelihood ratios of words and texts, and a logistic curve fitted on rows apart.

    ``counts`` maps each character n-gram to its counts in ordinary and toxic
    texts.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self.counts = counts
        self.weights = np.array([4.0, 0.0, -8.0])  # of the most toxic words, of the whole text, and a constant
        # After each context: characters and different characters, by class.
        self.after: dict[str, list[int]] = {}
        # Different characters before an n-gram, and before any that extends its context.
        self.before: Counter = Counter()
        self.before_any: Counter = Counter()
        for gram, (ordinary, toxic) in counts.items():
            total = self.after.setdefault(gram[:-1], [0, 0, 0, 0])
            total[0] += ordinary
            total[1] += toxic
            total[2] += ordinary > 0
            total[3] += toxic > 0
            if len(gram) > 1:
                self.before[gram[1:]] += 1
                self.before_any[gram[1:-1]] += 1
        self.kinds = Counter(g[:-1] for g in self.before)
        self.ratios: dict[str, float] = {}
        self.words: dict[str, float] = {}

    def shared(self, gram: str) -> float:
        """Probability of the last character after the others, by continuation counts of both classes."""
        if not gram:
            return 1e-4
        context, lower = gram[:-1], self.shared(gram[1:])
        if not (n := self.before_any[context]):
            return lower
        return (max(self.before[gram] - DISCOUNT, 0) + DISCOUNT * self.kinds[context] * lower) / n

    def ratio(self, gram: str) -> float:
        """How much likelier the last character is in toxic than in ordinary texts, as a logarithm."""
        while len(gram) > 1 and gram[:-1] not in self.after:
            gram = gram[1:]
        lower, seen = self.shared(gram[1:]), self.after.get(gram[:-1])
        if not seen:
            return 0.0
        chance = [(max(n - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower
                  for n, total, kinds in zip(self.counts.get(gram, (0, 0)), seen[:2], seen[2:])]
        return math.log(chance[1] / chance[0])

    def word(self, word: str) -> float:
        """The word's length-normalised log-likelihood ratio."""
        total, ratios, grams = 0.0, self.ratios, windows(word)
        if len(ratios) > 300_000:
            ratios.clear()
        for g in grams:
            if (r := ratios.get(g)) is None:
                r = ratios[g] = self.ratio(g)
            total += r
        return total / len(grams)

    def evidence(self, text: str) -> tuple[float, float]:
        """The mean ratio of the three most toxic different words, missing ones counting as 0, and that of the whole text."""
        words = self.words
        if len(words) > 400_000:
            words.clear()
        best, total, size = [0.0, 0.0, 0.0], 0.0, 0
        for w, n in Counter(_WORD.findall(text.lower())).items():
            if (v := words.get(w)) is None:
                v = self.word(w)
                if len(w) <= 40:
                    words[w] = v
            n *= len(w) + 1
            total += n * v
            size += n
            if v > best[0]:
                best[0] = v
                best.sort()
        return (best[2] + best[1] / 2 + best[0] / 4) / 1.75, total / max(1, size)

    def score(self, text: str) -> float:
        words, whole = self.evidence(text)
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.weights[0] * words + self.weights[1] * whole + self.weights[2]))))


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, by the id's text; fold 0 is never learned from."""
    return F.expr(f"crc32(cast({doc_id} as string)) % 5")


def character_counts(texts: DataFrame) -> dict[str, tuple[int, int]]:
    """Counts of character n-grams in ``text`` by ``toxic`` (0 or 1)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: tuple[Counter, Counter] = Counter(), Counter()
        grams: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words[toxic].update(_WORD.findall(text.lower()))
        for some, out in zip(words, grams):
            longest: Counter = Counter()
            for word, n in some.items():
                for w in windows(word):
                    longest[w] += n
            # Words share most of their windows, so the shorter n-grams come from the sums.
            for w, n in longest.items():
                for at in range(len(w)):
                    out[w[at:]] += n
        keys = list(grams[0].keys() | grams[1].keys())
        for at in range(0, len(keys), 50_000):
            part = keys[at:at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array([g[k] for k in part], type=pa.int64()) for g in grams)], names=["gram", "ordinary", "toxic"])

    counts = texts.select("text", "toxic").mapInArrow(count, "gram string, ordinary long, toxic long")
    table = counts.groupBy("gram").agg(F.sum("ordinary"), F.sum("toxic")).toArrow()
    return dict(zip(table[0].to_pylist(), zip(table[1].to_pylist(), table[2].to_pylist())))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 100_000) -> ClassModels:
    """Learn from labelled documents outside fold 0, at most ``rows`` of each class.

    Folds 1 to 3 give the counts, fold 4 the scale of the scores. Null and
    repeated labels are left out; without toxic or ordinary rows every text
    gets a low score.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_other"))
    known = known.where((F.col("toxic") == F.col("_other")) & (fold() != 0)).select("doc_id", F.col("toxic").cast("int"))
    some = [known.where(f"toxic = {k}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    texts = docs.select("doc_id", whole_text()).join(some[0].union(some[1]), "doc_id")
    models = ClassModels(character_counts(texts.where(fold() != 4)))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def weigh(texts: list, toxic: list) -> Iterator[tuple]:
        return ((*shared.value.evidence(t), k) for t, k in zip(texts, toxic))

    apart = map_rows(texts.where(fold() == 4).select("text", "toxic"), weigh, "words double, whole double, toxic int").toArrow()
    words, whole, toxic = (c.to_numpy() for c in apart.columns)
    models.weights = logistic(np.stack([words, whole], 1), toxic)
    models.ratios, models.words = {}, {}
    return models


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x`` and a constant, for a logistic curve through labels ``y``.

    Each class weighs the same. No column may speak against toxicity; one that
    would gets weight 0.
    """
    weights, used = np.array([4.0, 0.0, -8.0]), [0, 1]
    if not 0 < y.sum() < len(y):
        return weights
    sides = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    while used:
        z = np.column_stack([x[:, used], np.ones(len(y))])
        # A little shrinkage keeps separable classes from endless weights.
        shrink = np.diag([1e-3] * len(used) + [1e-6])
        w = np.append(np.zeros(len(used)), 0.0)
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -50, 50)))
            step = np.linalg.solve((z * (sides * p * (1 - p))[:, None]).T @ z + shrink, z.T @ (sides * (p - y)) + shrink @ w)
            w -= step
            if abs(step).max() < 1e-9:
                break
        against = [k for k, v in zip(used, w) if v <= 0]
        if not against and np.isfinite(w).all():
            weights = np.zeros(3)
            weights[[*used, 2]] = w
            return weights
        used = [k for k in used if k not in against] if against else []
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 100_000) -> DataFrame:
    """Per document: ``held_out`` (its label was never learned from), ``score`` from 0 to 1, and ``predicted``.

    Only the text decides. Null and empty texts get the score of a text
    without toxic words.
    """
    models = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, rows))

    def score(ids: list, texts: list) -> Iterator[tuple]:
        return ((i, models.value.score(t)) for i, t in zip(ids, texts))

    scored = map_rows(docs.select(F.col("doc_id").cast("long"), whole_text()), score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
                         F.expr("if(score >= 0.5, 1, 0)").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, rows: int = 100_000) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half; null texts stay."""
    models = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, rows))

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: models.value.score(t or ""))

    return docs.where(score("text") < 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
