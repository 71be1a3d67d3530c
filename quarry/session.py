"""Where jobs put the files they write.

Jobs that stage tables, keep streaming progress or cut lineage write below the shared folder
the cluster names in ``spark.checkpoint.dir``. The library only reads that setting; whoever
builds the session (a cluster's defaults, a test) sets it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"
