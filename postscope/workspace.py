"""Where jobs keep the tables they write: the shared folder the session names.

On a cluster, spark.checkpoint.dir names a folder every executor can reach. Jobs write their
materialised tables below it and cut lineage with checkpoint(). When the session names none, a
fresh local folder is made and set, but only for a local master: on a cluster a machine-local
folder would not be shared, so the setting is required there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, setting a fresh local one when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="postscope-")
    sc.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for a named job output."""
    base = shared_dir(spark)
    return "/".join([base, "postscope", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run of a job."""
    return job_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
