"""Spark settings the jobs are designed for, applied only where unset."""

from pyspark.sql import SparkSession

RECOMMENDED_SQL_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones
    # (a hot ticker in a shuffle join), and pick broadcast joins from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Larger scan splits for the big tables (trades, payload bodies).
    "spark.sql.files.maxPartitionBytes": "256m",
    # Lets the per-request limit of 5,000 bars run as a partial limit before
    # its shuffle (the default threshold, 1,000, is below it).
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
}


def apply_recommended(spark: SparkSession, settings: dict[str, str] = RECOMMENDED_SQL_SETTINGS) -> None:
    """Set each recommended SQL setting the application was not launched with."""
    launched = spark.sparkContext.getConf()
    for key, value in settings.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
