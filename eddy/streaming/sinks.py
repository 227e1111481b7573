"""Replay-safe sinks for ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure, with the same
input. Every sink here is idempotent per micro-batch:

* :class:`EpochTable` writes each micro-batch into a folder of its own,
  ``epoch=<batch id>``, so a replay replaces exactly the rows it wrote before.
  Readers aggregate over epochs, so counts that a late record adds to an old
  window simply arrive in a later epoch; no streaming state has to hold every
  window forever. Micro-batches are merged as they get older, so reads stay
  short on long runs.
* :class:`BatchAppender` adds the counts of time batches to an existing,
  unpartitioned Parquet table in files named after the run and the time span;
  late records and replays renew the files of their spans.

Batch ids restart with a new checkpoint, so a table belongs to one
checkpoint (one run).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

EPOCH = "epoch"
LEVEL = "level"


class EpochTable:
    """A Parquet folder of per-micro-batch rows, one folder per micro-batch.

    Plain tables (no ``keys``) keep rows as written, in ``epoch=<id>``.
    Summable tables (``keys`` and ``values`` given) are read as ``values``
    summed per ``keys`` over all micro-batches, then passed through
    ``project``. Tables whose parts combine in another way, such as by maxima,
    give ``combine`` instead, which may be applied any number of times and
    returns the columns it gets. The micro-batches of both lie in ``level=0/epoch=<id>``. Whenever
    ``merge`` to the power of n of them are complete, their sums go to
    ``level=n/epoch=<last id>``, up to level ``levels``; no older micro-batch
    is read for that. Readers take the highest level there is of each range.
    A replayed micro-batch merges the same folders again.

    Folders that were merged are removed ``grace`` micro-batches later, when
    no query over an earlier view should read them any more, and only if this
    object wrote them; those of earlier runs stay and are passed over.

    ``keep``, a SQL condition that may be changed between writes, limits what is
    read, merged and so kept in storage (see :meth:`expire`).

    ``view``, when given, is re-registered as a global temporary view after
    every write, so that SQL from any session sees each micro-batch as soon
    as it is written.
    """

    def __init__(
        self,
        path: str,
        view: str | None = None,
        keys: Sequence[str] | None = None,
        values: Sequence[str] | None = None,
        project: Callable[[DataFrame], DataFrame] | None = None,
        skip_empty: bool = True,
        merge: int = 8,
        levels: int = 4,
        grace: int = 100,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.path = path.rstrip("/")
        self.view = view
        self.combine = combine
        self.keys = list(keys) if keys else None
        self.values = list(values or [])
        self.project = project or (lambda df: df)
        self.skip_empty = skip_empty
        self.merge = merge
        self.levels = levels
        self.grace = grace
        self.keep: str | None = None
        self.schema: StructType | None = None  # of the stored rows, once something was written
        self._written: set[str] = set()
        self._merged: list[tuple[int, str]] = []  # folders to remove, each with the micro-batch that merged it

    @property
    def summable(self) -> bool:
        return self.keys is not None or self.combine is not None

    def write(self, rows: DataFrame, epoch_id: int) -> bool:
        """Store ``rows`` as micro-batch ``epoch_id``; False when skipped as empty."""
        if rows.is_cached or not self.skip_empty:
            return self._write(rows, int(epoch_id))
        rows = rows.persist()  # the emptiness test and the write compute them once
        try:
            return self._write(rows, int(epoch_id))
        finally:
            rows.unpersist()

    def _write(self, rows: DataFrame, epoch_id: int) -> bool:
        if self.skip_empty and rows.isEmpty():
            return False
        self._save(rows, self._folder(0, epoch_id))
        self.schema = StructType([*rows.schema.fields, StructField(EPOCH, LongType())])
        if self.summable:
            self._merge_up_to(rows.sparkSession, epoch_id)
            self._remove_merged(rows.sparkSession, epoch_id)
        if self.view:
            self.publish(rows.sparkSession)
        return True

    def _folder(self, level: int, epoch: int) -> str:
        return f"{self.path}/{LEVEL}={level}/{EPOCH}={epoch}" if self.summable else f"{self.path}/{EPOCH}={epoch}"

    def _save(self, rows: DataFrame, folder: str) -> None:
        # Naming the folder, rather than partitioning by a constant column,
        # leaves the plan the same for every micro-batch, so its compiled code is used again.
        rows.write.mode("overwrite").parquet(folder)
        self._written.add(folder)

    def exists(self, spark: SparkSession) -> bool:
        """Whether anything has been stored yet (on any Hadoop-compatible file system)."""
        fs, path = file_system(spark, self.path)
        return bool(fs.exists(path))

    def _children(self, spark: SparkSession, folder: str, prefix: str) -> list[int]:
        fs, path = file_system(spark, folder)
        if not fs.exists(path):
            return []
        found = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                found.append(int(name[len(prefix):]))
        return sorted(found)

    def parts(self, spark: SparkSession, below: int | None = None) -> list[tuple[int, int]]:
        """The (level, last epoch) of the folders that together hold each micro-batch once.

        ``below`` leaves out that level and higher ones. A merged folder counts
        once it is complete.
        """
        fs, _ = file_system(spark, self.path)
        found: list[tuple[int, int]] = []
        levels = [n for n in self._children(spark, self.path, f"{LEVEL}=") if below is None or n < below]
        for level in sorted(levels, reverse=True):
            for epoch in self._children(spark, f"{self.path}/{LEVEL}={level}", f"{EPOCH}="):
                covered = any(last - self.merge**n < epoch <= last for n, last in found if n > level)
                if not covered and (level == 0 or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(
                        f"{self._folder(level, epoch)}/_SUCCESS"))):
                    found.append((level, epoch))
        return found

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        """A reader that knows the schema, if this object has written; inferring it costs a job each time."""
        return spark.read.schema(self.schema) if self.schema else spark.read

    def _read(self, spark: SparkSession, parts: list[tuple[int, int]]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"nothing stored in {self.path} yet")
        rows = self._reader(spark).option("basePath", self.path).parquet(*[self._folder(*p) for p in parts])
        rows = rows.drop(LEVEL).withColumn(EPOCH, F.col(EPOCH).cast("long"))
        return rows.where(self.keep) if self.keep else rows

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every stored row, with its ``epoch`` (merged rows carry the last of theirs)."""
        return self._read(spark, self.parts(spark)) if self.summable else self._reader(spark).parquet(self.path)

    def _summed(self, df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(df)
        return df.groupBy(*self.keys).agg(*[F.sum(v).cast("long").alias(v) for v in self.values])

    def _merge_up_to(self, spark: SparkSession, epoch: int) -> None:
        """Sum the micro-batches of the largest range that ends with ``epoch``; no others are read."""
        level = max(n for n in range(self.levels + 1) if (epoch + 1) % self.merge**n == 0)
        if level == 0:
            return
        parts = [p for p in self.parts(spark, below=level) if epoch - self.merge**level < p[1] <= epoch]
        cores = spark.sparkContext.defaultParallelism
        self._save(self._summed(self._read(spark, parts).drop(EPOCH)).coalesce(max(1, cores // 2)), self._folder(level, epoch))
        self._merged += [(epoch, self._folder(*p)) for p in parts]

    def expire(self, spark: SparkSession, epoch: int) -> None:
        """Let folders without any row to ``keep`` go the way of merged ones."""
        parts = self.parts(spark)
        live = {r[EPOCH] for r in self._read(spark, parts).select(EPOCH).distinct().collect()}
        self._merged += [(epoch, self._folder(*p)) for p in parts if p[1] not in live]

    def _remove_merged(self, spark: SparkSession, epoch: int) -> None:
        """Remove folders merged at least ``grace`` micro-batches ago, if this object wrote them."""
        old = [f for merged, f in self._merged if merged + max(1, self.grace) <= epoch]
        self._merged = [(merged, f) for merged, f in self._merged if merged + max(1, self.grace) > epoch]
        for folder in self._written.intersection(old):
            fs, path = file_system(spark, folder)
            fs.delete(path, True)
            self._written.discard(folder)

    def result(self, spark: SparkSession) -> DataFrame:
        """The table as readers see it now."""
        rows = self.rows(spark).drop(EPOCH)
        return self.project(self._summed(rows) if self.summable else rows)

    def publish(self, spark: SparkSession) -> None:
        self.result(spark).createOrReplaceGlobalTempView(self.view)


def file_system(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


class BatchAppender:
    """Keep one final row per key of each time batch in an existing, unpartitioned table.

    Micro-batches store partial counts per ``batch_id`` in a pending
    :class:`EpochTable` inside the table folder (``_pending``, hidden from
    readers). The run's rows in the table lie in one file for each span of
    ``span`` batches, named ``part-<run>-<span number>.parquet``. A micro-batch
    sums the spans it touches over all micro-batches so far and puts the new
    file in the place of the old, so a late record corrects its batch, and a
    replayed micro-batch writes the same rows again. Spans are written in
    parallel.
    """

    def __init__(self, table_dir: str, run_id: int, keys: Sequence[str], value: str,
                 to_table: Callable[[DataFrame], DataFrame], span: int = 720) -> None:
        self.table_dir = table_dir.rstrip("/")
        self.run_id = int(run_id)
        self.keys = list(keys)
        self.value = value
        self.to_table = to_table
        self.span = span
        self.pending = EpochTable(f"{self.table_dir}/_pending/run-{self.run_id}", keys=self.keys, values=[value])

    def write(self, counts: DataFrame, epoch: int) -> None:
        """Store micro-batch ``epoch``'s partial counts and renew the spans they belong to."""
        spark, number, counts = counts.sparkSession, F.expr(f"floor(batch_id / {self.span})"), counts.persist()
        try:
            if not self.pending.write(counts, epoch):
                return
            touched = [r[0] for r in counts.select(number).distinct().collect()]
        finally:
            counts.unpersist()
        stored = self.pending.rows(spark).withColumn("_span", number)
        near = F.col("batch_id").between(min(touched) * self.span, (max(touched) + 1) * self.span - 1)
        final = stored.where(near & F.col("_span").isin(touched)).groupBy("_span", *self.keys).agg(
            F.sum(self.value).alias(self.value))
        staging = f"{self.table_dir}/_staging/{self.run_id}-{int(epoch)}"
        rows = self.to_table(final, "_span").repartition(len(touched), "_span")
        rows.write.mode("overwrite").partitionBy("_span").parquet(staging)
        self._put_in_place(spark, staging)

    def _put_in_place(self, spark: SparkSession, staging: str) -> None:
        jvm = spark._jvm
        fs, path = file_system(spark, staging)
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), spark._jsc.hadoopConfiguration())
        how = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        for folder in fs.listStatus(path):
            name = folder.getPath().getName()
            if name.startswith("_span="):
                for st in fs.listStatus(folder.getPath()):
                    if st.getPath().getName().endswith(".parquet"):
                        target = f"{self.table_dir}/part-{self.run_id}-{name[6:]}.parquet"
                        files.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(target), how)
