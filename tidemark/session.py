"""Session-level helpers: where jobs write their intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and stream checkpoints.

    This is ``spark.checkpoint.dir`` as the cluster names it. Without it there is no folder
    that all machines are known to see, so jobs that write stop here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else ever writes there."""
    return f"{shared_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/tidemark/checkpoints")
