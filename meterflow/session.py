"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can reach it, so tables and checkpoints written there
    survive the loss of any one machine. Only a local-mode session without the
    setting gets a fresh folder of its own, which is then set as the session's
    checkpoint folder; on a cluster the setting is required.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by the cluster"
            )
        value = tempfile.mkdtemp(prefix="meterflow-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job, new on every call, under the shared folder."""
    return f"{shared_dir(spark)}/meterflow/{label}-{uuid.uuid4().hex[:12]}"


# Session settings the jobs are tuned for. The JVM doesn't compile methods of
# over 8000 bytes to machine code. The staging projection stays below that by
# itself; where further steps make its generated method longer, Spark is told to
# fall back to per-operator code.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs are tuned for on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured as the jobs expect (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("meterflow")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
