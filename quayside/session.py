"""Session construction and the shared work folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime join-strategy choice,
# partition coalescing, skew-join splitting) and UTC as the session time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quayside", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS, an object
    store). Only a local-mode session without the setting gets a fresh folder of its
    own, so that single-machine runs work out of the box.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a frame reading it back.

    Used for intermediates that several branches of a plan read: it cuts the
    lineage, so a lost executor does not recompute the upstream joins, and the
    branches read the saved rows instead of re-running them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
