"""Lake tables on Parquet: snapshots, per-ticker partitions, appends and upserts.

Every writer here relies on Spark's own write modes. Replacing a ticker's rows
is a dynamic partition overwrite: only partitions that receive rows change, so
other tickers stay intact and a retried write gives the same result.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition column of tables kept per ticker, and the flag of the rows that hold data.
TICKER_KEY = "ticker_key"
IS_DATA = "is_data"
# Up to so many tickers are named in a filter on partitions; more are joined.
LISTED_TICKERS = 1000
# Into how many tasks Spark deals the listing of a table's folders; by default, each folder has its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at path, or None when nothing is stored there yet."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(max(32, 2 * spark.sparkContext.defaultParallelism)))
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    finally:
        spark.conf.set(LISTING_TASKS, before)


def is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the whole table at path with df."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, key: str) -> None:
    """Replace the partitions of `key` that df has rows for; leave others intact.

    Rows are first gathered by key. The rebalance hint lets adaptive execution put
    small keys together in one task and split a hot one among several.
    """
    (df.hint("rebalance", key).write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite")
     .partitionBy(key)
     .parquet(path))


def ticker_key(ticker: Column) -> Column:
    """Names a ticker's partition. Never empty: Spark would read an empty partition value back as NULL."""
    return F.coalesce(F.concat(F.lit("t"), ticker), F.lit("none"))


def write_tickers(rows: DataFrame, path: str, loaded: DataFrame | None = None) -> None:
    """Replace the stored rows of every ticker in `loaded`, or of those `rows` holds; leave others intact.

    Each ticker, the NULL and the empty one included, has a partition of its own. A loaded
    ticker also gets one marker row, so that the same write empties the partition of
    one that has no rows any more. `read_tickers` leaves the markers out.
    """
    stored = rows.select(ticker_key(F.col("ticker")).alias(TICKER_KEY), F.lit(True).alias(IS_DATA),
                         *[c for c in rows.columns if c != "ticker"])
    if loaded is not None:
        markers = loaded.select(ticker_key(F.col("ticker")).alias(TICKER_KEY)).distinct()
        stored = stored.unionByName(markers.withColumn(IS_DATA, F.lit(False)), allowMissingColumns=True)
    write_partitions(stored, path, TICKER_KEY)


def read_tickers(spark: SparkSession, path: str, schema: T.StructType, only: DataFrame | None = None) -> DataFrame | None:
    """A table kept by `write_tickers`, or None when nothing is stored yet.

    With `only`, the rows of its tickers: where these are few, no other partition is read; more of them
    are joined, and Spark leaves out other partitions while it runs if it can broadcast the list. The
    ticker comes from the partition's name, so a filter on it prunes partitions too.
    """
    stored = [f for f in schema.fields if f.name != "ticker"]
    keys = [T.StructField(IS_DATA, T.BooleanType()), T.StructField(TICKER_KEY, T.StringType())]
    table = read_or_none(spark, path, T.StructType(stored + keys))
    if table is None:
        return None
    table = table.where(IS_DATA)
    if only is not None:
        wanted = only.select(ticker_key(F.col("ticker")).alias(TICKER_KEY)).distinct()
        few = [r[0] for r in wanted.limit(LISTED_TICKERS + 1).collect()]
        if len(few) <= LISTED_TICKERS:
            table = table.where(F.col(TICKER_KEY).isin(few))
        else:
            # All keys pass this filter, but Spark prunes partitions by a joined list only if that is filtered.
            table = table.join(wanted.where(F.length(TICKER_KEY) > 0), TICKER_KEY, "left_semi")
    ticker = F.when(F.col(TICKER_KEY).startswith("t"), F.substring(TICKER_KEY, 2, 1 << 30))
    return table.withColumn("ticker", ticker).select(*schema.fieldNames())


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Add rows to a table. Those of a partition are first gathered, so that not every task writes a file into each."""
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def stage(df: DataFrame, staging_root: str) -> DataFrame:
    """Materialise df in a staging slot and read it back.

    Used before overwriting partitions that df itself reads. Each staging
    root holds one slot that every batch overwrites, so staging does not grow
    with the number of batches; a retried batch rewrites it. Folders starting
    with `_` are hidden from Parquet readers of the parent table.
    """
    path = f"{staging_root.rstrip('/')}/current"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to path finished (its _SUCCESS marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add a micro-batch's rows to a table, in partitions of the batch's own.

    A retried batch replaces what its first attempt wrote, so the table belongs to one checkpoint.
    """
    (df.withColumn("batch", F.lit(batch_id)).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(*partition_by, "batch").parquet(path))


def bucket_of(key_cols: list[str], buckets: int):
    return F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int")


def upsert_latest(updates: DataFrame, path: str, key_cols: list[str], order_cols: list[str],
                  buckets: int = 64) -> DataFrame:
    """Keep, per key, the row with the largest order_cols among stored and new rows.

    The table is partitioned by a hash bucket of the key; only buckets that
    the updates touch are read, merged and overwritten, and a retried batch
    gives the same table. Returns the rows that won in the touched buckets.
    """
    spark = updates.sparkSession
    data_cols = [c for c in updates.columns]
    updates = updates.withColumn("bucket", bucket_of(key_cols, buckets))
    touched = [r.bucket for r in updates.select("bucket").distinct().collect()]
    stored = read_or_none(spark, path)
    merged = updates
    if stored is not None and touched:
        merged = stored.where(F.col("bucket").isin(touched)).select(*data_cols, "bucket").unionByName(updates)
    best = F.max(F.struct(*order_cols, *[c for c in data_cols if c not in key_cols + order_cols]))
    winners = merged.groupBy(*key_cols, "bucket").agg(best.alias("_w"))
    winners = winners.select(*key_cols, "bucket", *[F.col(f"_w.{c}").alias(c) for c in data_cols
                                                    if c not in key_cols])
    staged = stage(winners, f"{path.rstrip('/')}/_staging")
    write_partitions(staged, path, "bucket")
    return staged.drop("bucket")
