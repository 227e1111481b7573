"""Stored tables: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Stream table ``name``, whether it is one Parquet file or a folder of them.

    The file source takes a plain path for a folder only; a pattern, here one
    that matches just the table's own name, may also meet a file.
    """
    return spark.readStream.schema(schema).parquet(f"{table_path(root, name)[:-1]}[t]")


def table_bytes(spark: SparkSession, root: str, name: str) -> int:
    """What table ``name`` takes in storage (on any Hadoop-compatible file system)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
