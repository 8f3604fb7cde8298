"""SparkSession settings the analyses rely on.

All time logic assumes a UTC session: month boundaries, purchase days and the
parsed timestamps are defined in UTC. Adaptive query execution stays on so that
shuffle partitions coalesce on small inputs and skewed join partitions (a hot
product, the pooled unknown person) are split at run time.
"""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "parcelpulse",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` should be sized so one partition fits comfortably in
    an executor task (roughly 128-256 MB of shuffled data per partition);
    AQE then coalesces partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, kept state and written reports.

    This is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, so a cluster never writes state
    to a machine-local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="parcelpulse-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under :func:`shared_dir` for one run's output."""
    import uuid

    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
