"""Shared folders for checkpoints and written intermediate tables.

Jobs that cut lineage or write side tables use the folder the cluster names in
``spark.checkpoint.dir`` (shared storage that survives executor loss). A local
session with no such setting gets a fresh temporary folder, which is only
acceptable because every executor then runs on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="delaycast-checkpoints-")
    sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/delaycast-runs/{name}-{uuid.uuid4().hex}"


def posix_path(path: str) -> str:
    """A ``file:`` URI or plain path as a POSIX path; other schemes are refused."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} is not a POSIX path; this step needs a local or mounted folder")
    return path
