"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC instants, adaptive execution for skewed keys.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

_LOCAL_WORK_DIRS: dict[int, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume (all times are UTC instants)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "brinescope", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stage tables.

    Uses the checkpoint folder the cluster configures.  Only a local-mode
    session without one gets a fresh private folder, which is then also
    registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    key = id(sc)
    if key not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="brinescope-")
        sc.setCheckpointDir(path)
        _LOCAL_WORK_DIRS[key] = sc.getCheckpointDir() or path
    return _LOCAL_WORK_DIRS[key].rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return os.path.join(work_dir(spark), "outputs", f"{job}-{uuid.uuid4().hex[:12]}")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """df dealt by keys over four times the session's shuffle partitions.

    For steps that take long over few bytes, such as fitting models: adaptive execution merges partitions by size, and would
    leave such a step to a few tasks.  Many small tasks even out keys that take longer than others.
    """
    return df.repartition(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
