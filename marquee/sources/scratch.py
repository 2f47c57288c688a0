"""Folders for job outputs and intermediate tables.

Outputs that later stages read back, and tables written to cut a long lineage,
go under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor can reach them and a lost executor loses nothing. Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. A local-mode session without one gets a fresh
    folder of its own; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
