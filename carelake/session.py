"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "carelake") -> SparkSession:
    """Session for local runs and tests.

    On a cluster, submit with the cluster's own settings instead; the jobs only
    rely on AQE (on by default) and on ``spark.checkpoint.dir`` when they cut lineage.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep streaming progress and lineage cuts below it. Only in a local session
    may the setting be absent; a fresh local folder is registered then.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="carelake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Bytes a shuffle or scan partition should hold: small enough to stay in executor
# memory during the full-row duplicate removal, large enough to keep task counts sane.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def size_for_input(spark: SparkSession, input_bytes: int) -> int:
    """Sizes shuffles and scans for a job reading ``input_bytes`` of exports.

    The widest shuffle removes exact duplicates and so carries whole raw rows;
    Parquet input expands in memory, so partitions are counted on twice the input
    size. AQE then coalesces small partitions and splits skewed ones at run time.
    Returns the shuffle partition count it set.
    """
    parts = -(-2 * input_bytes // TARGET_PARTITION_BYTES)
    parts = max(spark.sparkContext.defaultParallelism, parts)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(TARGET_PARTITION_BYTES))
    return parts


def input_size(spark: SparkSession, paths: list[str]) -> int:
    """Total bytes of the files below ``paths`` (from the listing; contents are not read)."""
    from pyspark.sql import functions as F

    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return int(listing.agg(F.sum("length")).collect()[0][0] or 0)
