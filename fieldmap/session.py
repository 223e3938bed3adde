"""Spark session settings and the shared working folder of a job.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is expected to be on
shared storage (HDFS, object store) so a lost executor never loses state.
Only when the setting is absent and Spark runs in local mode does fieldmap
create a private folder for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only on its measured size at run time: static
    # estimates of exploded spans and pixels are far too low.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The large profile scores 134 columns; keep whole-stage codegen on for it.
    "spark.sql.codegen.maxFields": "400",
}


def build_session(
    app_name: str = "fieldmap",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with fieldmap's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a private folder; any other
    deployment must name a shared folder, because executors can be lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state"
        )
    folder = tempfile.mkdtemp(prefix="fieldmap-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint folder for one run of ``job``."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fieldmap/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the checkpoint folder and return it read back.

    Used where one expensive intermediate (decoded geometry, spans) feeds
    several aggregates: each reads the written copy instead of recomputing
    it, and a lost executor rereads the shared files instead of redoing the
    work.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
