"""Where jobs keep intermediate and output tables.

Jobs that must write (stream checkpoints, staged tables, lineage cuts) write
under the shared folder the cluster names in ``spark.checkpoint.dir``.  The
library never invents a machine-local folder: the setting must be present.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        # A folder given to SparkContext.setCheckpointDir; Spark adds a
        # per-application subfolder, which is as good a root.
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
