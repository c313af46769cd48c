"""Spark session defaults and the shared working folder for jobs that write."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime statistics (including the broadcast decision,
# which then rests on a measured size), splits skewed join partitions, and the
# UI server stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "ledgerline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_settings(
    input_bytes: int,
    scan_bytes: int = 512 * 1024 * 1024,
    shuffle_bytes: int = 1024 * 1024 * 1024,
    merge_bytes: int = 256 * 1024 * 1024,
) -> dict[str, str]:
    """Scan and shuffle sizing for ``input_bytes`` of source Parquet.

    Scan splits are ``scan_bytes``.  The initial shuffle partition count gives
    a shuffle of the whole input about ``shuffle_bytes`` per partition; most
    shuffles here move far less (per-entity partial aggregates, key columns
    of the merge), and adaptive execution merges those partitions, and the
    range slices of ``sequence``, up to ``merge_bytes`` from measured sizes.
    Adaptive execution merges partitions but does not split them (skewed
    joins aside), so the count is sized for the largest shuffle, while larger
    scan splits keep map tasks times reducers (the shuffle block count) in
    bounds.  Pass the result as ``conf`` to :func:`build_session`."""
    shuffle = max(200, math.ceil(input_bytes / shuffle_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(merge_bytes),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name storage every executor can reach.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
