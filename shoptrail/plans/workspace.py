"""Where jobs put the files they write.

On a cluster, every output location lives under the shared folder named by
``spark.checkpoint.dir``, which all executors can reach. Only a local-mode
session without that setting gets a fresh local folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shoptrail-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unused location for one run's output ``name``."""
    root = shared_root(spark)
    return os.path.join(root.removeprefix("file:"), f"{name}-{uuid.uuid4().hex[:12]}")
