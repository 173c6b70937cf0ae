"""Session settings and shared storage locations.

Jobs write intermediate tables, stream checkpoints and reports under the
folder named by ``spark.checkpoint.dir``: on a cluster that setting must point
at shared storage (HDFS, object store), because executors anywhere may read
what another one wrote.  Only a local-mode session without the setting gets a
private scratch folder, so unit tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Event time is interpreted in UTC (window and batch boundaries are
    epoch-aligned), and AQE is on so shuffle partition counts adapt to the
    data size at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh scratch folder is created and
    registered; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="postlytics-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """Path of a new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` (``name.parquet``) inside a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"
