"""Session helpers: the shared checkpoint folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder the
    SparkContext already has). On a cluster it must be storage every executor
    shares, so no default is invented there; a local-mode session, whose
    executors all run in this process, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for the outputs of one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlens/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
