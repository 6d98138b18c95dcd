"""Lineage cutting for iterative jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    Reads the SparkContext's checkpoint directory, falling back to the
    ``spark.checkpoint.dir`` setting (and registering it with the context).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for what one run stores.

    It lies under the shared checkpoint folder the session names, else under
    the session's warehouse folder; both are shared storage on a cluster.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tickerlake/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder when one is configured.

    Without a configured folder the plan is returned unchanged: the caller's
    lineage then grows, which is harmless for a few iterations.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)
