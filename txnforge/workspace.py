"""Where jobs put the folders they create.

Output and streaming checkpoint folders must live on storage every executor
and a restarted driver can reach. Jobs take them from the session:
``spark.checkpoint.dir`` when set (a shared folder the cluster names), else
the SparkContext's checkpoint directory, else the SQL warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job outputs and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run."""
    return f"{shared_root(spark)}/txnforge/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    The session's own checkpoint folder is used; one is set only where the session has none.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
