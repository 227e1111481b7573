"""Tables of what follows from messages in their order of time, kept right when messages come late."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import bucket
from eddy.streaming.sinks import file_system

HOUR = "hour"
EPOCH = "epoch"


class TimelineTable:
    """Messages stored by hour, and rows derived from each hour's messages.

    A micro-batch adds its messages to their hours (``messages/hour=<h>/epoch=<id>``)
    and derives the rows of just these hours again (``derived/epoch=<id>/hour=<h>``).
    Readers take the newest rows of each hour, and ``settle`` joins up the
    hours. So a late message costs its own hour, not the whole table.

    ``derive`` gets the messages of whole hours, which have a ``timestamp`` and
    the column ``hour``, and returns rows that keep ``hour``. Hours that gave
    rows once must go on doing so as messages are added. Replaced rows are
    removed ``grace`` micro-batches later, if this object wrote them.
    """

    def __init__(self, path: str, derive: Callable[[DataFrame], DataFrame], settle: Callable[[DataFrame], DataFrame],
                 view: str | None = None, grace: int = 100) -> None:
        self.path = path.rstrip("/")
        self.derive = derive
        self.settle = settle
        self.view = view
        self.grace = grace
        self._written: dict[int, set[int]] = {}  # hours by the micro-batch that derived them here

    def write(self, messages: DataFrame, epoch: int) -> None:
        """Add micro-batch ``epoch``; writing it again changes nothing."""
        spark, epoch = messages.sparkSession, int(epoch)
        rows = messages.withColumn(HOUR, bucket("timestamp", 3600)).persist()
        try:
            hours = sorted(r[0] for r in rows.select(HOUR).distinct().collect())
            if not hours:
                return
            # Rebalancing gives an hour one file or, when it is large, several.
            rows.withColumn(EPOCH, F.lit(epoch)).hint("rebalance", HOUR).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy(HOUR, EPOCH).parquet(f"{self.path}/messages")
        finally:
            rows.unpersist()
        stored = spark.read.schema(rows.schema).option("basePath", f"{self.path}/messages").parquet(
            *[f"{self.path}/messages/{HOUR}={h}" for h in hours])
        self.derive(stored).hint("rebalance", HOUR).write.mode("overwrite").partitionBy(HOUR).parquet(f"{self.path}/derived/{EPOCH}={epoch}")
        self._written[epoch] = set(hours)
        self._remove_replaced(spark, epoch)
        if self.view:
            self.result(spark).createOrReplaceGlobalTempView(self.view)

    def newest(self, spark: SparkSession) -> dict[int, int]:
        """For each hour, the last complete micro-batch that derived its rows."""
        fs, root = file_system(spark, f"{self.path}/derived")
        found: dict[int, int] = {}
        for epoch in fs.listStatus(root) if fs.exists(root) else []:
            number = epoch.getPath().getName().removeprefix(f"{EPOCH}=")
            names = [st.getPath().getName() for st in fs.listStatus(epoch.getPath())] if number.isdigit() else []
            if "_SUCCESS" in names:
                for hour in (int(n.removeprefix(f"{HOUR}=")) for n in names if n.startswith(f"{HOUR}=")):
                    found[hour] = max(found.get(hour, 0), int(number))
        return found

    def result(self, spark: SparkSession) -> DataFrame:
        """The table as readers see it now."""
        folders = [f"{self.path}/derived/{EPOCH}={e}/{HOUR}={h}" for h, e in self.newest(spark).items()]
        if not folders:
            raise FileNotFoundError(f"nothing stored in {self.path} yet")
        return self.settle(spark.read.option("basePath", f"{self.path}/derived").parquet(*folders).drop(EPOCH))

    def _remove_replaced(self, spark: SparkSession, epoch: int) -> None:
        """Remove rows that a micro-batch at least ``grace`` ago replaced."""
        renewed: set[int] = set()
        for old in sorted((e for e in self._written if e + self.grace <= epoch), reverse=True):
            for hour in self._written[old] & renewed:
                fs, path = file_system(spark, f"{self.path}/derived/{EPOCH}={old}/{HOUR}={hour}")
                fs.delete(path, True)
            self._written[old] -= renewed
            renewed |= self._written[old]
        self._written = {e: hours for e, hours in self._written.items() if hours}
