"""Session settings the jobs rely on, and where they keep their files.

Checkpoints, streaming state and written tables go under the shared folder
the cluster names in ``spark.checkpoint.dir``; every run takes a fresh
sub-folder there, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir``. In local mode, where driver and
    executors share one machine, a session without the setting gets a new
    folder of its own; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for checkpoints")
        base = tempfile.mkdtemp(prefix="eddy-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eddy-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a small intermediate result is read twice (once for its
    bounds, once for the answer), so the scan and parse are not repeated and
    a lost executor does not force recomputing from the source.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    # Cached first: writing a reliable checkpoint otherwise computes the plan
    # a second time after the action that triggers it.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings for running the jobs on a cluster, sized from the input.

    Scan and shuffle partitions aim at ``partition_bytes`` each, so tasks fit
    executor memory and spill little; AQE merges small shuffle partitions and
    splits skewed ones at run time. Streaming state (record de-duplication)
    lives in RocksDB with changelog checkpoints, so it can exceed executor
    memory and checkpoints cost in proportion to the changes.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def stream_partitions(spark: SparkSession, n: int | None = None):
    """Start streaming queries inside this block with ``n`` shuffle (and state) partitions.

    A streaming query takes its own copy of the session settings when it
    starts, and the number of state partitions is fixed in its checkpoint
    from then on; the session's own setting is restored on leaving the
    block. ``n`` defaults to the cluster's cores: state partitions sized for
    the stream rather than for the largest batch query.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, old)
