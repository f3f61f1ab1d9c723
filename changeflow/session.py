"""Session helpers: a configured local session and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "changeflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All stamps are UTC wall-clock times; make formatting and parsing agree.
    JSON objects may repeat a name, which is valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach. Only a local session without that setting gets a fresh temporary
    folder, which then also becomes its checkpoint folder.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="changeflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/changeflow-runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set one session setting for the duration of a block, then restore it.

    A streaming query copies the session's settings when it starts, so this
    sizes a query without changing the caller's session afterwards.
    """
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def state_partitions(spark: SparkSession, requested: int | None = None) -> str:
    """Partitions for a stream's state: as requested, else the cluster's parallelism.

    The number is fixed in the stream's checkpoint at its first start.
    """
    return str(requested or spark.sparkContext.defaultParallelism)
