"""Word-count tables in storage: registration, safe writes, retention, compaction.

Tables are plain Parquet folders named in the session catalog. Changes that
replace a table's rows (de-duplication, expiry, compaction) write a complete
new version into a fresh folder and then point the catalog at it with one
``ALTER TABLE ... SET LOCATION``; a reader resolves the table name to either
the old or the new folder, never to a mix of both. Old versions are left in
place for the caller to remove once no reader needs them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the stored word-count table, in table order.
WORD_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
    ]
)


def _quote(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Name the Parquet folder (or file) ``path`` as table ``name`` with an explicit schema.

    Idempotent: an existing table of that name is left unchanged. With the
    schema given, an empty or missing folder gives an empty table.
    """
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet LOCATION {_sql_str(path)}"
    )
    return spark.table(name)


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """Make files written into the table's folder since the last read visible."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """(Re-)register a global view over the stored table after a write.

    A global temporary view is visible to every session of the application
    (also to a SQL server started inside it), and it is defined over the
    table name, so a query reads the files present when it starts.
    """
    spark.catalog.refreshTable(table)
    spark.table(table).createOrReplaceGlobalTempView(view)
    return spark.table(f"global_temp.{view}")


def write_if_absent(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path`` only if nothing exists there, not even an empty folder."""
    df.write.mode("ignore").parquet(path)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def new_version_dir(base: str) -> str:
    return f"{base.rstrip('/')}/v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, versions_dir: str,
                 files: int | None = None) -> str:
    """Write ``rows`` as the table's new version and switch the table to it at once.

    Returns the new folder. ``rows`` may be derived from the table itself:
    the new version goes to a different folder, so nothing is read and
    overwritten at the same time.
    """
    target = new_version_dir(versions_dir)
    out = rows.select(*[F.col(c) for c in spark.table(name).columns])
    if files:
        out = out.coalesce(files)
    out.write.parquet(target)
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_sql_str(target)}")
    spark.catalog.refreshTable(name)
    return target


def replay_copies_removed(df: DataFrame) -> DataFrame:
    """Drop second copies written by replayed batches.

    A batch writes each name once, so two rows equal in every column with a
    known ``run_id`` are one row written twice. Rows of the old writer (null
    ``run_id``) cannot be told apart from genuine repeats and are all kept.
    """
    known = df.where(F.col("run_id").isNotNull()).dropDuplicates()
    return known.unionByName(df.where(F.col("run_id").isNull()))


def retained(df: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Rows of batches in the ``hours`` before ``as_of``: ``as_of - hours < batch_time <= as_of``."""
    as_of = F.lit(as_of).cast("timestamp") if not isinstance(as_of, F.Column) else as_of
    return df.where(
        (F.col("batch_time") > as_of - F.expr(f"INTERVAL {int(hours)} HOURS"))
        & (F.col("batch_time") <= as_of)
    )


def latest_batch_time(df: DataFrame):
    """The newest ``batch_time`` in the table (one number read back)."""
    return df.agg(F.max("batch_time")).first()[0]


def table_bytes(df: DataFrame) -> int:
    """On-disk size of the files behind ``df``, from Spark's plan statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def compact(spark: SparkSession, name: str, versions_dir: str,
            target_file_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite table ``name`` into files of about ``target_file_bytes`` and switch to them.

    The number of output files follows from the table's size. Read
    partitions are merged with ``coalesce`` rather than shuffled, so
    compaction costs one read and one write; rows are unchanged as a multiset.
    """
    df = spark.table(name)
    files = max(1, -(-table_bytes(df) // target_file_bytes))
    return replace_rows(spark, name, df, versions_dir, files=files)


def register_partitioned_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                               partition_col: str) -> DataFrame:
    """Like :func:`register_table`, for a folder partitioned by ``partition_col`` (``col=value`` sub-folders)."""
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet "
        f"PARTITIONED BY ({_quote(partition_col)}) LOCATION {_sql_str(path)}"
    )
    return spark.table(name)
