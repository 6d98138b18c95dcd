"""Loose files: JSON documents, landed bronze payloads and object listings."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.sources import lake
from tickerlake.sources.payloads import JSON_OPTIONS


def write_documents(payloads: DataFrame, root: str) -> None:
    """Store the body of each payload as a text file of its own, followed by a line feed.

    ``payloads`` has kind, payload_id and body; the file's folders are named after the first two. NULL and
    empty bodies are left out. Storing a payload again replaces its file.
    """
    (payloads.where(F.col("body") != "").select("kind", "payload_id", F.col("body").alias("value"))
     .repartition("kind", "payload_id").write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("kind", "payload_id").text(root))


def _below(root: str) -> Column:
    """Each file's path below root. Spark names files by percent-encoded URIs."""
    folder = re.sub(r"^\w+:/+", "", root).strip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.locate(f"/{folder}/", path) + len(folder) + 2, 1 << 30)


def document_fields(relative_path: Column) -> list[Column]:
    """kind and payload_id of a file that `write_documents` stored."""
    return [F.regexp_extract(relative_path, r"(?:^|/)kind=([^/]*)/", 1).alias("kind"),
            F.regexp_extract(relative_path, r"/payload_id=(-?\d+)/", 1).cast("long").alias("payload_id")]


def document_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored text file below root, at any depth, as one row: object_key (the path below root) and text."""
    return (spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
            .select(_below(root).alias("object_key"), F.col("value").alias("text")))


def json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one-document-per-file JSON with a declared schema, one row per document.

    Documents that do not fit the schema keep their text in `_corrupt_record`
    and NULL fields, so a caller can quarantine them. The corrupt column is
    added to the schema when absent.
    """
    if schemas.CORRUPT_COLUMN not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(schemas.CORRUPT_COLUMN, T.StringType())])
    return document_scan(spark, path).select(F.from_json("text", schema, JSON_OPTIONS).alias("d")).select("d.*")


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema (never inferred).

    Declaring partition columns as strings keeps tickers such as 0700 intact.
    """
    return spark.read.schema(schema).parquet(path)


LANDED = T.StructType([*schemas.BAR_PAYLOADS.fields, T.StructField("url", T.StringType())])

# Without a format of its own, JSON would keep only milliseconds.
LANDED_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def land_bronze(payloads: DataFrame, root: str) -> None:
    """Append fetched payloads, whole, to the bronze landing folder.

    Each append writes new uniquely named JSON-lines files, so a file stream
    sees every reload; the bronze key travels as a column instead of a path
    that would be rewritten. Failed fetches are landed too, as rows. Missing columns are NULL.
    """
    _landed(payloads).write.mode("append").options(**LANDED_OPTIONS).json(root)


def land_once(payloads: DataFrame, folder: str) -> DataFrame:
    """Land payloads in a folder of their own, unless that was done before, and read them back.

    A run that is repeated after a failure thus doesn't fetch again what has landed.
    """
    spark = payloads.sparkSession
    if not lake.committed(spark, folder):
        _landed(payloads).write.mode("overwrite").options(**LANDED_OPTIONS).json(folder)
    return read_bronze(spark, folder)


def _landed(payloads: DataFrame) -> DataFrame:
    return payloads.select(*[F.col(f.name) if f.name in payloads.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in LANDED.fields])


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landed payloads as a table (JSON lines, one payload per line)."""
    return spark.read.schema(LANDED).options(**LANDED_OPTIONS).json(root)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Name and size of each landed file. No file is read for it."""
    return spark.read.format("binaryFile").load(root).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size_bytes"))


def stream_bronze(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payloads as a stream, picking up each append as it lands."""
    reader = spark.readStream.schema(LANDED).options(**LANDED_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(root)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored data files under root: object_key (relative), size_bytes, last_modified.

    Uses the binaryFile source without selecting `content`, so no file is
    read. Like every Spark file source it skips empty files and paths whose
    names start with `_` or `.`.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(_below(root).alias("object_key"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("last_modified"))
