"""Text and time expressions: the word tokenizer, UTF-8 decoding, epoch arithmetic.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Split a line at every U+0020 space, the way Java's ``String.split(" ")`` does.

    Leading and doubled spaces give empty tokens, trailing empty tokens are
    dropped, a line of only spaces gives no token and the empty line gives one
    empty token. Tabs, no-break spaces, CR and LF stay inside tokens.

    ``split`` keeps trailing empties, so the line is right-trimmed of spaces
    first; a line that is all spaces becomes an empty array.
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(" "))
    return F.when(
        (F.length(line) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


def plain_words(line: Column | str) -> Column:
    """The non-empty pieces of a line between U+0020 spaces."""
    return F.filter(F.split(_col(line), " ", -1), lambda w: w != "")


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal invalid subsequence replaced by one U+FFFD."""
    return F.make_valid_utf8(_col(value))


def _floor_div(num: Column, den: int) -> Column:
    """Exact floor division of a BIGINT by a positive constant, negatives included."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (also before 1970)."""
    return _floor_div(F.unix_micros(_col(ts)), _MICROS)


def floor_div(num: Column, den: int) -> Column:
    """``floor(num / den)`` for BIGINT ``num`` and a positive integer ``den``."""
    return _floor_div(num, den)


def bucket(ts: Column | str, seconds: int) -> Column:
    """``floor(epoch seconds / seconds)``: the id of a micro-batch or tumbling window."""
    return _floor_div(epoch_seconds(ts), seconds)


def bucket_start(bucket_id: Column, seconds: int) -> Column:
    """Start timestamp of a bucket produced by :func:`bucket`."""
    return F.timestamp_seconds(bucket_id * F.lit(seconds))
