"""Where jobs that store layers put them when the caller names no location.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, which is then also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set to a temporary one only in local mode)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored layers")
    folder = tempfile.mkdtemp(prefix="tripmart-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def fresh_root(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tripmart/{purpose}-{uuid.uuid4().hex[:12]}"
