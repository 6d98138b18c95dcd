"""Sources: JSON scans, bronze landing and streaming, object listing, fetching."""

import json
import os

from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import events as E
from tickerlake.sources import fetch, files, lake
from tickerlake.sources import payloads as P


def test_json_scan_keeps_corrupt_documents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "docs")
    os.makedirs(folder)
    # Made-up documents; b.json is corrupt on purpose.
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump({"ticker": "AAA", "results": [{"o": 1, "c": 2, "t": 0}]}, f, indent=2)
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"ticker": "BBB", "results": [{"c": "2.0"}]}')
    df = files.json_scan(spark, folder, schemas.BAR_DOCUMENT)
    rows = {r.ticker: r for r in df.collect()}
    assert rows["AAA"][schemas.CORRUPT_COLUMN] is None
    assert df.where(F.col(schemas.CORRUPT_COLUMN).isNotNull()).count() == 1


def test_fetch_land_and_stream_bronze(spark, scratch_dir):
    def transport(url):  # in-process stand-in for the provider
        if "BAD" in url:
            raise ConnectionError("refused")
        if "MISSING" in url:
            return 404, None, "not found"
        return 200, json.dumps({"ticker": url.rsplit("/", 1)[-1], "results": [{"c": 1.0}]}), None

    reqs = spark.createDataFrame(
        [(10, 1, "bronzeLayer/AAAuserData.json", "https://provider.invalid/AAA"),
         (20, 2, "bronzeLayer/BADuserData.json", "https://provider.invalid/BAD"),
         (30, 3, "bronzeLayer/MISSINGuserData.json", "https://provider.invalid/MISSING")],
        "payload_id long, request_id long, object_key string, url string")
    fetched = fetch.fetch_payloads(reqs, fetch.http_provider(transport, concurrency=2))
    got = {r.request_id: (r.http_status, r.error is None) for r in fetched.collect()}
    assert got == {1: (200, True), 2: (None, False), 3: (404, False)}

    root = os.path.join(scratch_dir, "bronze")
    files.land_bronze(fetched, root)
    files.land_bronze(fetched.where("request_id = 1"), root)  # a reload lands as new files
    landed = files.read_bronze(spark, root)
    assert landed.count() == 4
    assert P.decode_bars(landed).where("state = 'ok'").count() == 2

    q = (files.stream_bronze(spark, root).writeStream.format("memory").queryName("bronze_rows")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM bronze_rows").first().n == 4

    events = E.encode_fetch_events(landed).collect()
    assert [json.loads(r.detail) for r in events] == [
        {"status": "success", "s3_key": "bronzeLayer/AAAuserData.json"}] * 2


def test_list_objects_skips_hidden_and_empty(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    os.makedirs(os.path.join(root, "bronzeLayer", "_staging"))
    for rel, text in [("bronzeLayer/AuserData.json", "{}"), ("bronzeLayer/_staging/x.json", "{}"),
                      ("bronzeLayer/empty.json", ""), ("bronzeLayer/.hidden.json", "{}")]:
        with open(os.path.join(root, rel), "w") as f:
            f.write(text)
    keys = sorted(r.object_key for r in files.list_objects(spark, root).collect())
    assert keys == ["bronzeLayer/AuserData.json"]


def test_many_partitions_are_listed_in_few_tasks(spark, scratch_dir):
    """A task for each ticker's folder would take longer than the listing itself."""
    cores = spark.sparkContext.defaultParallelism
    folders = max(32, 2 * cores) + 8
    spark.range(folders).select("id", F.col("id").alias("key")).coalesce(1).write.partitionBy("key").parquet(f"{scratch_dir}/t")
    spark.sparkContext.setJobGroup("listing", "")
    table = lake.read_or_none(spark, f"{scratch_dir}/t", "id long, key long")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks < folders for s in stages)
    assert table.count() == folders


def test_partitions_of_other_tickers_are_pruned_by_a_long_list_too(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(lake, "LISTED_TICKERS", 1)
    bars = [(t, float(n)) for n, t in enumerate(("A", "B", "", None, "C"))]
    lake.write_tickers(spark.createDataFrame(bars, "ticker string, open double"), f"{scratch_dir}/bars")
    only = lake.stage(spark.createDataFrame([("A",), ("A",), ("",), (None,), ("X",)], "ticker string"), f"{scratch_dir}/only")
    found = lake.read_tickers(spark, f"{scratch_dir}/bars", schemas.SILVER_BARS, only)
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.ticker, r.open) for r in found.collect()} == {("A", 0.0), ("", 2.0), (None, 3.0)}
