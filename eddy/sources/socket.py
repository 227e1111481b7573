"""Text lines from a TCP socket, and the landed copy of such lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.sources.tables import read_table

SOCKET_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("ts", T.TimestampType())]
)


def socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Stream newline-delimited lines from ``host:port`` as ``value, ts``.

    ``ts`` is the time Spark received the line. The socket source keeps no
    offsets, so it cannot replay after a failure; land the lines first
    (see :func:`stream_landed_lines`) where recovery matters.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
        .select(F.col("value"), F.col("timestamp").alias("ts"))
    )


def landed_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of received lines stored as table ``name``."""
    return read_table(spark, root, name).select("value", "ts")


def stream_landed_lines(
    spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream received lines from the files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(SOCKET_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
