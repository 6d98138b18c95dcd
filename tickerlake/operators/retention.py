"""Retention of raw (bronze) objects: listing, purge manifests and pending input."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.operators.runs import completion_events


def list_bronze_objects(objects: DataFrame, root: str = settings.BRONZE_PREFIX) -> DataFrame:
    """Data files under root: no folder markers, empty objects or hidden paths.

    A path segment after root that starts with `_` or `.` (staging and hidden
    files) excludes the object. relative_path is the key without root.
    """
    rel = F.substring(F.col("object_key"), len(root) + 1, 1 << 30)
    hidden = F.exists(F.split(rel, "/"), lambda s: s.startswith("_") | s.startswith("."))
    return (objects.where(F.col("object_key").startswith(root)
                          & ~F.col("object_key").endswith("/")
                          & (F.col("size_bytes") != 0)
                          & ~hidden)
            .select(rel.alias("relative_path"), "size_bytes", "last_modified"))


def purge_candidates(objects: DataFrame, root: str = settings.BRONZE_PREFIX,
                     suffix: str = ".json") -> DataFrame:
    """Payload objects under root with the exact payload suffix."""
    return objects.where(F.col("object_key").startswith(root) & F.col("object_key").endswith(suffix))


def _latest_success(events: DataFrame) -> DataFrame:
    """Per key: the latest time a run over it reported SUCCEEDED (one row per key)."""
    return (completion_events(events)
            .where((F.col("status") == "SUCCEEDED") & F.col("s3_key").isNotNull())
            .groupBy(F.col("s3_key").alias("object_key"))
            .agg(F.max("event_time").alias("succeeded_at")))


def purge_processed_bronze(objects: DataFrame, events: DataFrame,
                           root: str = settings.BRONZE_PREFIX) -> DataFrame:
    """The purge manifest: objects processed successfully after their last change.

    Completion events are first reduced to one row per key, so the join never
    pairs an object with each of its events.
    """
    return (purge_candidates(objects, root)
            .join(_latest_success(events), "object_key")
            .where(F.col("succeeded_at") >= F.col("last_modified"))
            .select("object_key", "size_bytes", "last_modified"))


def unprocessed_bronze_objects(objects: DataFrame, events: DataFrame,
                               root: str = settings.BRONZE_PREFIX) -> DataFrame:
    """Payload objects the purge must spare, with their processing attempts."""
    attempts = (completion_events(events).where(F.col("s3_key").isNotNull())
                .groupBy(F.col("s3_key").alias("object_key"))
                .agg(F.count_distinct("event_id").alias("attempts")))
    processed = purge_processed_bronze(objects, events, root).select("object_key")
    return (purge_candidates(objects, root)
            .join(processed, "object_key", "left_anti")
            .join(attempts, "object_key", "left")
            .select("object_key", "last_modified",
                    F.coalesce("attempts", F.lit(0)).alias("attempts")))


def purge(manifest: DataFrame, delete_keys: Callable[[Iterable[str]], None] | None = None) -> DataFrame:
    """Apply a purge manifest; a dry run unless a deleter is given.

    delete_keys receives the object keys of one partition of the manifest, on
    an executor, and removes them from the object store (for example with a
    batched delete request). Deleting is idempotent, so a retried task is
    harmless. Call this only after gold is written. Returns the manifest.
    """
    if delete_keys is not None:
        manifest.select("object_key").foreachPartition(
            lambda rows: delete_keys(r.object_key for r in rows))
    return manifest


# DuckDB statements of the same results over the raw `bronze_objects` and
# `bus_events` tables, used as independent checks of the operators above.

LIST_BRONZE_OBJECTS_SQL = """
SELECT substr(object_key, 13) AS relative_path, size_bytes, last_modified
FROM bronze_objects
WHERE starts_with(object_key, 'bronzeLayer/') AND NOT ends_with(object_key, '/') AND size_bytes <> 0
  AND NOT list_bool_or(list_transform(string_split(substr(object_key, 13), '/'),
                                      lambda s: starts_with(s, '_') OR starts_with(s, '.')))
"""

_COMPLETIONS_SQL = """
SELECT event_id, event_time,
  CASE WHEN json_type(jd, '$.status') = 'VARCHAR' THEN json_extract_string(jd, '$.status') END AS status,
  CASE WHEN json_type(jd, '$.s3_key') = 'VARCHAR' THEN json_extract_string(jd, '$.s3_key') END AS s3_key
FROM (SELECT *, CASE WHEN json_valid(detail) THEN detail END AS jd FROM bus_events)
WHERE source = 'app.job_trigger' AND detail_type = 'JobCompletion'
  AND coalesce(json_type(jd) = 'OBJECT', false)
"""

_CANDIDATES_SQL = """
SELECT * FROM bronze_objects WHERE starts_with(object_key, 'bronzeLayer/') AND ends_with(object_key, '.json')
"""

PURGE_PROCESSED_BRONZE_SQL = f"""
SELECT o.object_key, o.size_bytes, o.last_modified FROM ({_CANDIDATES_SQL}) o
WHERE EXISTS (SELECT 1 FROM ({_COMPLETIONS_SQL}) e
              WHERE e.status = 'SUCCEEDED' AND e.s3_key = o.object_key AND e.event_time >= o.last_modified)
"""

UNPROCESSED_BRONZE_OBJECTS_SQL = f"""
SELECT o.object_key, o.last_modified,
  (SELECT count(DISTINCT event_id) FROM ({_COMPLETIONS_SQL}) e WHERE e.s3_key = o.object_key) AS attempts
FROM ({_CANDIDATES_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({_COMPLETIONS_SQL}) e
                  WHERE e.status = 'SUCCEEDED' AND e.s3_key = o.object_key AND e.event_time >= o.last_modified)
"""
