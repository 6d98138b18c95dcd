"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: spark.checkpoint.dir, else one in the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or spark.sparkContext.getCheckpointDir() or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate")
    return folder.rstrip("/")


#: With this setting Spark deletes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Tables that one run writes to cut its lineage.

    A lost executor costs at most the tasks since the last written table.
    ``drop`` deletes a table of this run that nothing reads any more; what is
    left belongs to lazily read results and goes with the shared folder.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"
        self.paths: dict[int, str] = {}
        self.count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write df and return it as read from the written table. Its shuffle files go at once."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}-{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this workspace wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(stored)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
