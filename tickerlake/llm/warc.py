"""WARC archives without repeated payloads.

Headers are shuffled by payload digest to find, for every payload, the record
that keeps it. All others are written as revisit records: a fresh header that
refers to the original response, without the payload. Reading joins them again.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size cost less than a reference to them.
LEAST_REVISIT_BYTES = 1000
#: Records in a file, so that a task can hold a whole one.
RECORDS_PER_FILE = 1000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, record_type string, page_id long, url string, payload_digest string, "
           "refers_to_record string, payload binary")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to gzipped archives in a new folder.

    The payload is the html in UTF-8, empty for null. Of the records with equal
    payloads of at least ``least_bytes`` bytes, that with the largest page_id is the
    response and the others revisit it; rows that share it are all responses. Null
    ids rank below all others. Other columns are ignored.
    """
    records = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).select(
        "*", F.sha1("payload").alias("digest"))
    headers = records.where(F.octet_length("payload") >= least_bytes).select("page_id", "url", "digest")
    originals = (headers.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("original"),
                                               F.max_by("url", "page_id").alias("original_url"))
                 .where(F.col("n") > 1).drop("n"))
    resolved = records.join(originals, "digest", "left")
    # A payload that is too short can't have the digest of a longer one.
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")).cast("binary")
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id"), F.col("digest")),
        F.lit("\r\nWARC-Date: "), date,
        _field("WARC-Target-URI", _one_line(F.col("url"))), _field("X-Page-ID", F.col("page_id").cast("string")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "),
                                 _record_id(F.col("original"), F.col("digest")),
                                 _field("WARC-Refers-To-Target-URI", _one_line(F.col("original_url"))))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    # Two line ends close a record; the writer adds the last line feed.
    record = F.concat(head.cast("binary"), block, F.lit(b"\r\n\r"))
    (resolved.select(record.cast("string").alias("value")).write
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _record_id(page: Column, digest: Column) -> Column:
    """A stable record id, from the page's id and its payload."""
    value = F.md5(F.concat_ws(" ", F.coalesce(page.cast("string"), F.lit("-")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(value, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _one_line(url: Column) -> Column:
    return F.regexp_replace(url, r"[\x00-\x20\x7f]", "%20")


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, gzipped or not, with the payload of responses.

    Every file is read whole by one task.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64() if t == "long" else pa.string())
                            for n, t in (f.split() for f in _RECORD.split(", "))])
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(list(parse_records(content.as_py())), schema=schema)

    return files.mapInArrow(run, _RECORD)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive, by their stated lengths."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode("utf-8", "replace").split("\r\n")[1:]
        head = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        end = body + int(head["content-length"])
        response = head["warc-type"] == "response"
        page = head.get("x-page-id")
        yield {"record_id": head["warc-record-id"], "record_type": head["warc-type"], "page_id": int(page) if page else None,
               "url": head.get("warc-target-uri"), "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
               "refers_to_record": head.get("warc-refers-to"),
               "payload": data[data.index(b"\r\n\r\n", body) + 4:end] if response else None}
        at = end + 4


def digest_payloads(records: DataFrame) -> DataFrame:
    """Records with payload_bytes and payload_digest, computed from the payload that was read, instead of it; null for revisits."""
    return records.select("record_id", "page_id", "url", "record_type", "refers_to_record",
                          F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))


def resolve_revisits(digested: DataFrame) -> DataFrame:
    """Join the revisits of ``digest_payloads`` to the responses they refer to.

    Returns every record with refers_to (the response's page_id, null for responses);
    revisits get payload_bytes and payload_digest from their response. Only revisits
    are joined: responses refer to nothing, and would all meet under one null key.
    """
    responses = digested.where(F.col("record_type") == "response")
    originals = responses.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
                                 "payload_bytes", "payload_digest").distinct()
    revisits = (digested.where(F.col("record_type") == "revisit").drop("payload_bytes", "payload_digest")
                .join(originals, "refers_to_record", "left"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(columns).union(revisits.select(columns))
