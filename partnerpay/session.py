"""Session settings and the shared work folder used by jobs that write tables.

Jobs never pick a machine-local folder: written tables live under the folder
the cluster names in ``spark.checkpoint.dir`` (or, when that is unset, under
the warehouse folder, which is the cluster's shared table location).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (timestamps in the tables
# are UTC instants), adaptive execution for runtime re-planning and skew, and
# files listed by few tasks, since a task for each file or folder takes longer to start than to run.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "partnerpay", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and checkpoints.

    ``spark.checkpoint.dir`` is read from the session; when it is unset the
    warehouse folder is used and registered as the checkpoint folder, so
    ``DataFrame.checkpoint()`` works in every job.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/").rsplit("/", 1)[0]
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_partnerpay"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/checkpoints")
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, never reused by another run."""
    return f"{shared_dir(spark)}/partnerpay/{purpose}/{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or view name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
