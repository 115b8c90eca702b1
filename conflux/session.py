"""Session helpers: where scratch output goes and how tables are read.

Intermediate tables (fan-out copies, staged round trips) must live in storage
every executor can reach. The cluster names that folder in
``spark.checkpoint.dir``; we read it from the session. Only a local-mode
session without that setting gets a fresh temporary folder, so tests and
single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for scratch tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="conflux-checkpoint-"))
        root = sc.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/conflux-{label}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table of a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def recommended_conf(shuffle_partitions: int = 4000, partition_bytes: str = "256m") -> dict:
    """Session settings these jobs assume on a large cluster; pass to ``SparkSession.builder.config(map=...)``.

    Adaptive execution re-plans at run time: it coalesces small shuffle
    partitions, splits skewed join partitions (a hot key on the large side
    of a join), and switches to a broadcast when a side turns out small.
    Broadcasts are only taken below Spark's measured size threshold. Set
    ``spark.checkpoint.dir`` yourself to shared storage (not a local disk).
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.bucketing.enabled": "true",
    }
