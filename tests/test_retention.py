"""Purge manifests and applying them."""

import datetime as dt
import json
import os

from tickerlake.operators import retention as RT

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _objects(spark, rows):
    return spark.createDataFrame(rows, "object_key string, size_bytes long, last_modified timestamp")


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, t, "app.job_trigger", "JobCompletion", json.dumps(d)) for i, (t, d) in enumerate(rows)],
        "event_id long, event_time timestamp, source string, detail_type string, detail string")


def test_only_processed_json_under_root_is_purged(spark, scratch_dir):
    objects = _objects(spark, [
        ("bronzeLayer/a.json", 10, T0),                     # processed after its change
        ("bronzeLayer/b.json", 10, T0),                     # not processed
        ("bronzeLayer/c.JSON", 10, T0),                     # wrong suffix case
        ("bronzeLayer/d.json", 10, T0 + dt.timedelta(days=2)),  # changed after processing
        ("other/a.json", 10, T0),                           # outside the root
        ("bronzeLayer/e.json.tmp", 10, T0),
    ])
    events = _events(spark, [
        (T0 + dt.timedelta(days=1), {"status": "SUCCEEDED", "s3_key": "bronzeLayer/a.json"}),
        (T0 + dt.timedelta(days=1), {"status": "SUCCEEDED", "s3_key": "bronzeLayer/a.json"}),
        (T0 + dt.timedelta(days=1), {"status": "SUCCEEDED", "s3_key": "bronzeLayer/c.JSON"}),
        (T0 + dt.timedelta(days=1), {"status": "SUCCEEDED", "s3_key": "bronzeLayer/d.json"}),
        (T0 + dt.timedelta(days=1), {"status": "FAILED", "s3_key": "bronzeLayer/b.json"}),
        (T0 + dt.timedelta(days=1), {"status": "SUCCEEDED", "s3_key": "other/a.json"}),
    ])
    manifest = RT.purge_processed_bronze(objects, events)
    assert [r.object_key for r in manifest.collect()] == ["bronzeLayer/a.json"]
    pending = {r.object_key: r.attempts for r in RT.unprocessed_bronze_objects(objects, events).collect()}
    assert pending == {"bronzeLayer/b.json": 1, "bronzeLayer/d.json": 1}

    # Dry run by default: nothing is handed to a deleter.
    RT.purge(manifest)
    marks = os.path.join(scratch_dir, "deleted")
    os.makedirs(marks)

    def record(keys):  # stands in for an object-store delete call
        for k in keys:
            with open(os.path.join(marks, k.replace("/", "_")), "w"):
                pass

    RT.purge(manifest, record)
    assert os.listdir(marks) == ["bronzeLayer_a.json"]
