"""Where jobs write their tables.

Jobs that write (staging tables, merged tables, published marts, quarantines) need a
folder that every executor can reach.  The folder is taken from the session:

1. ``spark.wardcheck.workspace`` if it is set,
2. otherwise a sub-folder of the session's checkpoint directory
   (``spark.checkpoint.dir``), which a cluster points at shared storage.

Only a local-mode session without either setting gets a fresh temporary folder,
which then also becomes its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.wardcheck.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="wardcheck-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job."""
    root = spark.conf.get(WORKSPACE_CONF, None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/wardcheck-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str = "table") -> DataFrame:
    """``df`` written to a fresh folder and read back.

    Like a checkpoint this cuts the lineage and survives lost executors.  But it computes ``df`` only
    once, and its size is known afterwards: a checkpoint keeps the estimate of its plan, and in a loop of
    joins such estimates multiply until planning takes longer than the work.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_folder(spark: SparkSession, label: str) -> str:
    """A folder that all runs of a job share, for logs.  It outlives the session only where
    ``spark.wardcheck.workspace`` or ``spark.checkpoint.dir`` is set."""
    root = (spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_dir(spark))
    return f"{root.rstrip('/')}/wardcheck-{label}"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
