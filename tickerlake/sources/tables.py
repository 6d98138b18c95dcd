"""Raw input tables, stored as Parquet files named after the table."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns.

    Only the declared columns are selected, so Parquet column pruning applies
    and later filters reach the scan as pushed filters.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[f.name for f in schema.fields])


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    A table stored as a folder of part files is read from that folder. Otherwise
    new Parquet files landing in tables_dir under the table's file name are picked
    up as they arrive. The schema is declared, never inferred. A batch is bounded by
    its files or by their bytes; a table in many small files needs far fewer batches by the latter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, table_path(tables_dir, name)):
        return reader.parquet(table_path(tables_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()
