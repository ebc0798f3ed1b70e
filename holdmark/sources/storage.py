"""Where jobs put intermediate and side outputs: the cluster's shared folder.

Jobs that must write before they can answer (a round trip through files, a
streaming checkpoint, a materialised intermediate) write below the folder the
session names in ``spark.checkpoint.dir``, which on a cluster is a shared
file system that survives the loss of any executor.  A local session without
that setting gets a fresh temporary folder, set as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions that lack one."""
    folder = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder on a shared file system")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="holdmark-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder, for one run of one job."""
    return os.path.join(shared_folder(spark), "holdmark", f"{name}-{uuid.uuid4().hex}")


def written_table(frame: DataFrame, name: str) -> DataFrame:
    """The frame computed now and read back from Parquet, so that Spark plans with its true size.

    Meant for small results, which are written as one file; the work before that stays spread out.
    """
    path = new_work_path(frame.sparkSession, name)
    frame.repartition(1).write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
