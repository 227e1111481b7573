"""Word counting over text lines: tokens, per-batch counts, summaries, totals.

Lines carry ``batch_id``; a token is a piece of the line split at U+0020
(see :func:`eddy.functions.text.tokens`). Every aggregation here groups by
keys that include the word, so Spark combines counts map-side before the
shuffle and a very frequent word costs one row per map task, not one row
per occurrence.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.text import bucket, bucket_start, plain_words, tokens
from eddy.session import materialize

WORD_BATCH_SECONDS = 5


def with_batch(lines: DataFrame, ts: str = "ts", seconds: int = WORD_BATCH_SECONDS) -> DataFrame:
    """Add ``batch_id = floor(epoch seconds of ts / seconds)``."""
    return lines.withColumn("batch_id", bucket(ts, seconds))


def split_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """``batch_id, name``: one row per token occurrence."""
    return lines.select("batch_id", F.explode(tokens(value)).alias("name"))


def word_counts(words: DataFrame, seconds: int = WORD_BATCH_SECONDS) -> DataFrame:
    """``batch_id, batch_time, name, count``: occurrences of each name in each batch."""
    return (
        words.groupBy("batch_id", "name")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("batch_id", bucket_start(F.col("batch_id"), seconds).alias("batch_time"), "name", "count")
    )


def word_totals(counts: DataFrame, count: str = "count") -> DataFrame:
    """``name, total``: each name's total over all rows, as BIGINT."""
    return counts.groupBy("name").agg(F.sum(count).cast("long").alias("total"))


def batch_summary(lines: DataFrame, value: str = "value") -> DataFrame:
    """``batch_id, lines, tokens, distinct_names, empty_tokens`` per batch with a line.

    ``posexplode_outer`` keeps lines without tokens; a line is counted at its
    first token (or its null row), so lines, tokens and names come out of two
    aggregations with no join.
    """
    exploded = lines.select("batch_id", F.posexplode_outer(tokens(value)).alias("pos", "name"))
    per_name = exploded.groupBy("batch_id", "name").agg(
        F.count("name").alias("c"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("l"),
    )
    return per_name.groupBy("batch_id").agg(
        F.sum("l").cast("long").alias("lines"),
        F.sum("c").cast("long").alias("tokens"),
        F.count("name").cast("long").alias("distinct_names"),
        F.sum(F.when(F.col("name") == "", F.col("c")).otherwise(0)).cast("long").alias("empty_tokens"),
    )


def running_totals(counts: DataFrame) -> DataFrame:
    """``batch_id, name, count, running_total``: each name's total up to each batch.

    The window is per name and ordered by batch; a name has at most one row
    per batch, so a partition grows with the number of batches, not records.
    """
    w = Window.partitionBy("name").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.select(
        "batch_id", "name", "count", F.sum("count").over(w).cast("long").alias("running_total")
    )


def heavy_hitters(words: DataFrame, phi: float, error: float = 0.001) -> DataFrame:
    """``name, approx_count``: names making up at least ``phi`` of all tokens.

    One pass with a frequent-items sketch per task, which merge into one of
    bounded size however many different names there are. A count is never too
    low and at most ``error`` of all tokens too high, so no name that reaches
    ``phi`` is missed and none below ``phi - error`` is reported.
    """
    # The sketch is off by at most 3.5 / its size, which is a power of two of at least 4/3 of the tracked items.
    tracked, most = math.ceil(3.5 / error), math.ceil(1 / (phi - error))
    sketch = words.agg(F.expr(f"approx_top_k(name, {most}, {tracked})").alias("top"), F.count("name").alias("n"))
    return sketch.select("n", F.inline("top")).where(F.col("count") >= F.ceil(F.lit(Decimal(str(phi))) * F.col("n"))).select(
        F.col("item").alias("name"), F.col("count").alias("approx_count"))


def collocations(lines: DataFrame, value: str = "value", least: int = 2, least_score: float = 10.83) -> DataFrame:
    """``word1, word2, n, score``: neighbouring words that meet more often than chance would have it.

    The score is the log-likelihood ratio of the pair's two-by-two table;
    10.83 is passed by chance once in a thousand. Only pairs seen ``least``
    times are joined with the totals of their words, so a very frequent word
    meets few rows there.
    """
    words = plain_words(value)
    pairs = lines.select(words.alias("w")).where(F.size("w") > 1).select(
        F.inline(F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("word1"), F.expr("slice(w, 2, size(w) - 1)").alias("word2"))))
    counts = materialize(pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    first = counts.groupBy("word1").agg(F.sum("n").alias("r"))
    second = counts.groupBy("word2").agg(F.sum("n").alias("c"))
    met = counts.where(F.col("n") >= least).join(first, "word1").join(second, "word2").withColumn("all", F.lit(total).cast("double"))

    def part(count: str, expected: str) -> str:
        return f"if({count} = 0, 0D, ({count}) * ln(({count}) / ({expected})))"

    score = " + ".join([part("n", "r * c / all"), part("r - n", "r * (all - c) / all"), part("c - n", "(all - r) * c / all"),
                        part("all - r - c + n", "(all - r) * (all - c) / all")])
    return met.where("n > r * c / all").select("word1", "word2", "n", F.expr(f"2 * ({score})").alias("score")).where(
        F.col("score") >= least_score)
