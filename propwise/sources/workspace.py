"""Where jobs write their stage tables: below the session's checkpoint folder.

On a cluster the checkpoint folder must be shared storage named by
``spark.checkpoint.dir``; jobs never fall back to a machine-local folder
there. Only a local-mode session without that setting gets a fresh local
folder, as in tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stage tables and checkpoints")
    local = tempfile.mkdtemp(prefix="propwise-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete folders."""
    return os.path.join(checkpoint_root(spark), "propwise-runs", job, uuid.uuid4().hex)
