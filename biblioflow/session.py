"""Session helpers: where jobs keep checkpoints and intermediate tables.

Jobs that cut lineage or keep streaming state write under the shared folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
storage every executor can reach; it is read from the session and never
invented there.  Only a local-mode session without the setting gets a private
folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises on a non-local master without ``spark.checkpoint.dir``: a folder on
    the driver's own disk would be invisible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running this job"
        )
    # The setting itself is fixed once a session runs, so the context remembers the folder.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="biblioflow-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps start from files: their lineage is one scan deep, a lost
    executor costs at most this step, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
