"""Session helpers: shared storage location and run-scoped folders.

Jobs that materialise intermediate results (checkpoints, staged rewrites, streaming
checkpoints, written tables) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. A local session without that setting gets a fresh folder of
its own; a cluster session always names one, so executors never write to a
machine-local temporary path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
