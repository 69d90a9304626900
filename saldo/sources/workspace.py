"""Where runs keep their marts, logs and staged intermediates.

On a cluster this is the shared folder named by `spark.checkpoint.dir`, so staged data
survives the loss of an executor. Only a local session without that setting gets a
temporary folder of its own, which also becomes its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="saldo-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise df once as a reliable checkpoint in the shared folder and cut its
    lineage, so later jobs reuse it and a lost executor does not force recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
