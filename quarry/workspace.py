"""Shared working folder for tables, staged results and streaming checkpoints.

On a cluster every executor must see the folder, so it is taken from the session's
``spark.checkpoint.dir`` setting. Only a local session without that setting gets a
private temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set here only for local sessions)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # Spark adds a folder of its own for each session; streams need the same one again.
            return current.rstrip("/").rsplit("/", 1)[0]
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def workspace(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for one job's outputs; a different ``source`` gets a different folder."""
    path = f"{shared_root(spark)}/quarry/{job}"
    if source is not None:
        digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
        path = f"{path}/{digest}"
    return path
