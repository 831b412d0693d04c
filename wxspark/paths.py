"""Where jobs put the tables they write.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir``; a session without one falls back to its SQL
warehouse folder. Each run takes a fresh sub-folder, so no job ever has to
remove anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables and stream checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/wxspark/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df, name: str = "stage"):
    """Cut the lineage of ``df`` by writing it once to the shared folder and reading it back.

    Unlike ``Dataset.checkpoint``, which computes its input a second time to
    write it, this computes ``df`` once; the written copy survives the loss of
    any executor.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/wxspark-stages/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
