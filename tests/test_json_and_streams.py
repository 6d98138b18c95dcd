"""JSON validity at its edges, and tables of several files read as streams."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.payload_builders import element, listing_frame, listing_row
from tickerlake import schemas, settings
from tickerlake.functions.json import is_json_object_text, is_json_text
from tickerlake.operators import listing as L
from tickerlake.sources import payloads as P
from tickerlake.sources.tables import stream_table
from tickerlake.streaming import jobs


def test_text_after_a_value_is_not_json(spark):
    # Texts are made up, most of them corrupt on purpose.
    cases = {'{"a":1}': True, '\n\t{"a":1}\r\n': True, '{"a":[1]}] junk': False, '{"a":1}]': False, '{"a":1},{}': False,
             '{"a":1} x': False, "": False, "[1,2]": True, "3": True}
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select("text", is_json_text("text").alias("ok"))
    assert {r.text: r.ok for r in rows.collect()} == cases


def test_objects_may_follow_any_json_white_space(spark):
    rows = spark.createDataFrame([('\n{"a":1}',), ('\t {"a":1}',), ("\n[1]",), (None,)], "text string")
    assert [r[0] for r in rows.select(is_json_object_text("text")).collect()] == [True, True, False, False]


def test_keys_outside_the_declared_fields_are_ignored(spark):
    # Bodies are made up; the last two are corrupt on purpose.
    rows = [listing_row(1, [element("A")]),
            listing_row(2, [], body='{"type": 5, "results": [{"ticker": "A"}]}'),
            listing_row(3, [], body='{"results": [{"ticker": "A", "extra": {"name": 5}}]}'),
            listing_row(4, [], body='{"results": [{"ticker": "A", "name": 5}]}'),
            listing_row(5, [], body='{"results": [{"ticker": "A"}]}] junk')]
    states = {r.payload_id: r.state for r in P.decode_listing(listing_frame(spark, rows)).collect()}
    assert states == {1: "ok", 2: "ok", 3: "ok", 4: "bad_type", 5: "not_json"}


def test_stream_reads_every_file_of_a_table(spark, data_root, scratch_dir):
    requests = spark.read.parquet(f"{data_root}/sf0.001/ticker_requests.parquet")
    requests.repartition(3).write.parquet(f"{scratch_dir}/ticker_requests.parquet")
    query = (stream_table(spark, scratch_dir, "ticker_requests", 1).writeStream.format("memory").queryName("requests_in_parts")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("requests_in_parts").count() == requests.count()


def test_long_chain_of_issuers_is_one_group(spark):
    rows = [(f"T{k:03d}", str(k), str(k + 1)) for k in range(64)] + [("ALONE", None, "")]
    linked = [(t, a, None) for t, a, _ in rows] + [(t, b, None) for t, _, b in rows]
    groups = L.issuer_groups(spark.createDataFrame(linked, "ticker string, cik string, composite_figi string"))
    assert {(r.group_id, r.group_size) for r in groups.where(F.col("ticker") != "ALONE").collect()} == {("T000", 64)}
    assert [(r.group_id, r.group_size) for r in groups.where(F.col("ticker") == "ALONE").collect()] == [("ALONE", 1)]


def _in_three_files(spark, folder, name):
    """A table with one made-up row in each of three files."""
    values = {T.StringType(): F.lit("a"), T.TimestampType(): F.lit("2024-01-02 10:00:00").cast("timestamp"), T.ArrayType(T.IntegerType()): F.array(F.lit(1))}
    named = dict(zip(("source", "detail_type"), map(F.lit, settings.BARS_FETCHED), strict=True))
    columns = [named.get(f.name, values.get(f.dataType, F.col("id"))).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields]
    spark.range(3, numPartitions=3).select(*columns).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("query, tables", [
    (jobs.stream_clean_trades_query, ["trades"]),
    (jobs.stream_daily_bars_query, ["trades"]),
    (jobs.stream_lake_refresh_query, ["listing_payloads", "bar_payloads"]),
    (jobs.stream_route_events_query, ["bus_events"]),
])
def test_small_files_that_wait_make_one_batch(spark, scratch_dir, monkeypatch, query, tables):
    for name in tables:
        _in_three_files(spark, scratch_dir, name)
    monkeypatch.setattr(jobs, "work_folder", lambda spark, name: f"{scratch_dir}/work")
    query(spark, scratch_dir).collect()
    assert [f for f in os.listdir(f"{scratch_dir}/work/checkpoint/commits") if not f.startswith(".")] == ["0"]
