"""Tumbling and sliding time windows over epoch seconds.

A window is named by its end ``e``, a multiple of its slide, and holds the
times ``t`` with ``e - length <= t < e``; that is the moment a micro-batch
engine would report it. Windows are aligned to the epoch.

Records are first counted per whole second (one shuffle with map-side
combine), and only those per-second counts are expanded into the
``length / slide`` windows that cover them. The expansion therefore grows
with the number of busy seconds, not with the number of records, and all
window sizes can be derived from the same per-second counts in one
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import floor_div


@dataclass(frozen=True)
class WindowSpec:
    """A window of ``length`` seconds reported every ``slide`` seconds."""

    name: str
    length: int
    slide: int

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.length < self.slide or self.length % self.slide:
            raise ValueError(f"window {self.name}: length must be a positive multiple of slide")

    @property
    def per_record(self) -> int:
        """How many windows hold each record."""
        return self.length // self.slide

    def first_end(self, sec: int) -> int:
        """End of the first window that holds second ``sec``."""
        return (sec // self.slide + 1) * self.slide

    def last_end(self, sec: int) -> int:
        """End of the last window that holds second ``sec``."""
        return (sec // self.slide + self.per_record) * self.slide


# The three window sizes of the topic-a report: last second, last 10 seconds
# every 5 seconds, last minute every 10 seconds.
ONE_SECOND = WindowSpec("1s", 1, 1)
TEN_SECONDS = WindowSpec("10s_5s", 10, 5)
ONE_MINUTE = WindowSpec("60s_10s", 60, 10)
REPORT_SPECS = (ONE_SECOND, TEN_SECONDS, ONE_MINUTE)


def counts_per_second(df: DataFrame, sec: str = "sec", keys: Sequence[str] = ()) -> DataFrame:
    """``sec, *keys, n``: records per epoch second (and key)."""
    return df.groupBy(sec, *keys).agg(F.count(F.lit(1)).alias("n"))


def _window_ends(sec: str, spec: WindowSpec) -> str:
    """SQL for the ends of the windows holding second ``sec``: ``length / slide`` values, ``slide`` apart."""
    start = f"{sec} - pmod({sec}, {spec.slide}L)"
    return f"sequence({start} + {spec.slide}L, {start} + {spec.length}L, {spec.slide}L)"


def expand_to_windows(
    counts: DataFrame,
    specs: Sequence[WindowSpec],
    sec: str = "sec",
    keys: Sequence[str] = (),
    weight: str = "n",
) -> DataFrame:
    """``spec, window_end_s, *keys, n`` from per-second (or per-record) weights.

    Each input row is copied into the ``length / slide`` windows of every spec
    (a fixed, small fan-out), then summed per window in one aggregation.
    """
    per_spec = ", ".join(f"struct('{s.name}' as spec, {_window_ends(sec, s)} as ends)" for s in specs)
    exploded = (
        counts.select(F.expr(f"explode(array({per_spec}))").alias("_w"), *keys, F.col(weight).alias("_n"))
        .select("_w.spec", F.explode("_w.ends").alias("window_end_s"), *keys, "_n")
    )
    return exploded.groupBy("spec", "window_end_s", *keys).agg(
        F.sum("_n").cast("long").alias("n")
    )


def window_end_grid(
    spark: SparkSession, specs: Sequence[WindowSpec], first_sec: int, last_sec: int
) -> DataFrame:
    """``spec, window_end_s``: every window end of each spec covering ``[first_sec, last_sec]``.

    Generated with ``spark.range`` so the grid is spread over partitions
    instead of one long array in one task.
    """
    grids = []
    for s in specs:
        lo, hi = s.first_end(first_sec) // s.slide, s.last_end(last_sec) // s.slide
        grids.append(
            spark.range(lo, hi + 1).select(
                F.lit(s.name).alias("spec"), (F.col("id") * F.lit(s.slide)).alias("window_end_s")
            )
        )
    out = grids[0]
    for g in grids[1:]:
        out = out.unionByName(g)
    return out


def zero_filled_totals(
    spark: SparkSession,
    per_second: DataFrame,
    specs: Sequence[WindowSpec],
    first_sec: int | None,
    last_sec: int | None,
    sec: str = "sec",
    weight: str = "n",
) -> DataFrame:
    """``spec, window_end_s, n``: totals for every window end, 0 for empty windows.

    The grid rows carry weight 0 and are summed together with the real
    counts, so filling costs one aggregation rather than a join.
    """
    totals = expand_to_windows(per_second, specs, sec=sec, weight=weight)
    if first_sec is None:
        return totals
    grid = window_end_grid(spark, specs, first_sec, last_sec).withColumn("n", F.lit(0).cast("long"))
    return totals.unionByName(grid).groupBy("spec", "window_end_s").agg(
        F.sum("n").cast("long").alias("n")
    )


def second_range(per_second: DataFrame, sec: str = "sec") -> tuple[int | None, int | None]:
    """Smallest and largest second present: one tiny aggregate brought to the driver."""
    row = per_second.agg(F.min(sec).alias("lo"), F.max(sec).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


# Labels the report prints for each window size: (total label, by-type label).
REPORT_LABELS = {
    "1s": ("Last Second", "Last Second"),
    "10s_5s": ("Last 10 Seconds", "Last 10 Seconds"),
    "60s_10s": ("last Minute", "Last Minute"),
}


def labelled_lines(counts: DataFrame) -> DataFrame:
    """``spec, window_end_s, line``: the printed report of each window.

    ``counts`` holds ``spec, kind, window_end_s, messageType, n``. A row of
    kind ``total`` gives the total line and the by-type header, one of kind
    ``type`` a ``(type,n)`` line (a null type is written ``null``).
    """
    label, header = (" ".join(f"when '{spec}' then '{labels[i]}'" for spec, labels in REPORT_LABELS.items()) for i in (0, 1))
    lines = F.expr(f"""explode(if(kind = 'total',
        array(concat('Message count in Topic A in ', case spec {label} end, ': ', n),
              concat('Message count in Topic A Broken by Message Type ', case spec {header} end, ': ')),
        array(concat('(', coalesce(messageType, 'null'), ',', n, ')'))))""")
    return counts.select("spec", "window_end_s", lines.alias("line"))


def report_lines(totals: DataFrame, by_type: DataFrame) -> DataFrame:
    """The report lines (see :func:`labelled_lines`) of totals and by-type counts kept apart."""
    rows = by_type.select("spec", F.lit("type").alias("kind"), "window_end_s", "messageType", "n")
    none = F.lit(None).cast("string").alias("messageType")
    return labelled_lines(rows.unionByName(totals.select("spec", F.lit("total").alias("kind"), "window_end_s", none, "n")))


def fill_window_totals(
    spark: SparkSession, totals: DataFrame, specs: Sequence[WindowSpec] = REPORT_SPECS
) -> DataFrame:
    """``spec, window_end_s, n`` with a 0 row for every empty window between a spec's first and last.

    ``totals`` holds the non-empty windows. The bounds are one row per spec,
    brought to the driver to size a distributed ``spark.range`` grid.
    """
    by_name = {s.name: s for s in specs}
    bounds = totals.groupBy("spec").agg(F.min("window_end_s").alias("lo"), F.max("window_end_s").alias("hi"))
    grids = []
    for row in bounds.collect():
        s = by_name[row["spec"]]
        grids.append(
            spark.range(row["lo"] // s.slide, row["hi"] // s.slide + 1).select(
                F.lit(s.name).alias("spec"),
                (F.col("id") * F.lit(s.slide)).alias("window_end_s"),
                F.lit(0).cast("long").alias("n"),
            )
        )
    out = totals.select("spec", "window_end_s", F.col("n").cast("long").alias("n"))
    for g in grids:
        out = out.unionByName(g)
    return out.groupBy("spec", "window_end_s").agg(F.sum("n").cast("long").alias("n"))
