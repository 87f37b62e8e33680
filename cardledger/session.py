"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: event times are zone-less, so the session zone is pinned to
# UTC; adaptive execution re-plans joins at runtime and splits skewed join partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

SCAN_LIMIT = "spark.sql.files.maxPartitionBytes"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``SESSION_SETTINGS`` to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardledger") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def bound_scans(spark: SparkSession) -> None:
    """Let a task read at most 16 MB of files, unless the session has a limit of its own.

    Stored transactions take some 15 to 20 bytes each. With Spark's default of 128 MB one task would
    get about eight million of them, too many to sort in memory, and would spill them all to disk.
    """
    if spark.conf.get(SCAN_LIMIT, None) is None:
        spark.conf.set(SCAN_LIMIT, "16m")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh temporary folder becomes the checkpoint
    folder. On a cluster the setting is required, because machine-local folders are not visible
    to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cardledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure that ``DataFrame.checkpoint`` has a folder, the shared one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared root for one run of a writing job."""
    return f"{shared_root(spark)}/cardledger/{label}-{uuid.uuid4().hex[:12]}"
