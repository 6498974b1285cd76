"""Shared scratch space for jobs that land files or write tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage that every executor can reach. Only a local session
without that setting gets a fresh private folder, so tests and laptops work.
Each call hands out a new, unique subfolder; nothing is ever cleared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder ``<checkpoint root>/rostersnap/<purpose>-<unique id>``."""
    return f"{checkpoint_root(spark)}/rostersnap/{purpose}-{uuid.uuid4().hex[:12]}"
