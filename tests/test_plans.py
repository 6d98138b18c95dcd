"""Physical plans: what the optimizer must and must not produce."""

import contextlib
import inspect
import io

import pytest

from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row
from tickerlake import schemas
from tickerlake.operators import bars as B
from tickerlake.plans import jobs, queries as Q
from tickerlake.sources import lake

BATCH_QUERIES = [f for n, f in inspect.getmembers(Q, inspect.isfunction)
                 if not n.startswith("_") and f.__module__ == Q.__name__]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_no_pairwise_joins_or_python(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in text, bad


def test_gold_join_broadcasts_the_dimension(spark, data_root):
    text = plan_text(Q.gold_bars(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin Inner" in text
    assert "SortMergeJoin" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(Q.daily_bars(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<trade_id:bigint,ticker:string,traded_at:timestamp,price:double,size:bigint,seq:bigint>" in text
    text = plan_text(Q.validate_requests(spark, f"{data_root}/sf0.01"))
    assert "submitted_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_stored_silver_read_prunes_partitions(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    jobs.refresh_ticker_listing(listing_frame(spark, [listing_row(1, [element("QVRN"), element("B")])]), target)
    jobs.load_bars(bar_frame(spark, [bar_row(1, "QVRN", [bar("2024-01-02")]), bar_row(2, "B", [bar("2024-01-02")])]),
                   target, "r")
    silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS)
    text = plan_text(B.bars_in_range(silver, "QVRN", "2024-01-01", "2024-06-30"))
    filters = text.split("PartitionFilters: [")[1].split("\n")[0]
    assert "ticker_key#" in filters and "QVRN" in filters
    assert "GreaterThanOrEqual(trade_date" in text.split("PushedFilters: [")[1].split("\n")[0]
    assert B.bars_in_range(silver, "QVRN", "2024-01-01", "2024-06-30").count() == 1


def test_recommended_settings_respect_launch_settings(spark):
    from tickerlake.session import apply_recommended
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_recommended(spark, {"spark.sql.shuffle.partitions": "999",
                              "spark.sql.optimizer.windowGroupLimitThreshold": "5000"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == before  # set at launch, kept
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") == "5000"
    spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")


def test_gold_join_without_broadcast_gives_same_rows(spark, data_root):
    from tests.compare import normalized
    from tickerlake.operators import listing as L
    from tickerlake.sources.tables import read_table
    tables = f"{data_root}/odd"
    dim = L.refresh_ticker_listing(read_table(spark, tables, "listing_payloads"))
    silver = B.load_bars_silver(read_table(spark, tables, "bar_payloads"))
    small = normalized([tuple(r) for r in B.gold_bars(dim, silver).collect()])
    # Without the hint and without Spark's own size-based broadcast, the join shuffles.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = B.gold_bars(dim, silver, max_broadcast_rows=1)
        assert "SortMergeJoin Inner" in plan_text(shuffled)
        assert normalized([tuple(r) for r in shuffled.collect()]) == small
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
