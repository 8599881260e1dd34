"""Where jobs write intermediate and output tables when the caller names no folder.

The folder is the cluster's shared checkpoint location
(``spark.checkpoint.dir`` or the context's checkpoint directory), so every
executor sees it and the files outlive a lost executor. Only when the session
has none (a local session) is a fresh private folder created and set as the
checkpoint directory. Each call returns a new subfolder, so runs never
overwrite one another.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="footfall-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared root for one run of ``purpose``."""
    root = shared_root(spark)
    return os.path.join(root, "footfall", f"{purpose}-{uuid.uuid4().hex[:12]}")
