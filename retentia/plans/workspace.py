"""Where jobs keep stores, staging tables and reports when the caller names no folder.

On a cluster this is the shared folder the session names in ``spark.checkpoint.dir``; a local
session without one gets a temporary folder, set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="retentia-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run."""
    return f"{shared_root(spark)}/retentia-{label}-{uuid.uuid4().hex}"
