"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app: str = "panelkit",
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    A local session gets 8 shuffle partitions unless told otherwise. A cluster
    keeps its own setting; size it, or ``shuffle_partitions``, so that one
    partition stays around 128-256 MB at the target scale;
    adaptive execution then coalesces small partitions and splits skewed ones.
    ``driver_memory`` (such as ``"12g"``) only applies when this call starts
    the JVM; in local mode that JVM also runs every task, so it is the memory
    the tasks share.
    """
    builder = SparkSession.builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    spark = (
        builder
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; jobs put their checkpoints, stream state and written tables under
    it. Only a local session without that setting (a laptop or a test) gets
    a private temporary folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder every executor can reach (shared storage); "
                "checkpoints, stream state and written tables go there"
            )
        configured = tempfile.mkdtemp(prefix="panelkit-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """The folder under the shared checkpoint location that panelkit writes to."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/panelkit"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
