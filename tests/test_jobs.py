"""Lake jobs: what ends up stored after loads and reloads."""

import pytest
from pyspark.sql import functions as F

from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row
from tickerlake import schemas
from tickerlake.plans import jobs
from tickerlake.sources import lake


def _stored_gold(spark, target):
    return jobs.stored_gold(spark, target)


def _stored_silver(spark, target):
    return lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS)


def _dimension(spark, tickers):
    return listing_frame(spark, [listing_row(1, [element(t) for t in tickers])])


def test_reload_replaces_only_that_ticker(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    assert jobs.refresh_ticker_listing(_dimension(spark, ["AAA", "BBB"]), target)
    first = bar_frame(spark, [
        bar_row(10, "AAA", [bar("2024-01-02"), bar("2024-01-03"), bar("2024-01-04")]),
        bar_row(11, "BBB", [bar("2024-01-02"), bar("2024-01-03")]),
    ])
    assert jobs.load_bars(first, target, "run1")
    reload = bar_frame(spark, [bar_row(12, "AAA", [bar("2024-02-01", 20.0)], minutes=5)])
    assert jobs.load_bars(reload, target, "run2")
    gold = _stored_gold(spark, target)
    counts = {r.ticker: r["count"] for r in gold.groupBy("ticker").count().collect()}
    assert counts == {"AAA": 1, "BBB": 2}
    assert gold.where("ticker = 'AAA'").first().close == 20.0


def test_odd_ticker_symbols_round_trip(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    symbols = ["BRK.B", "X:ABCUSD", "0700", "A B", "a/b"]
    jobs.refresh_ticker_listing(_dimension(spark, symbols), target)
    payloads = bar_frame(spark, [bar_row(20 + i, t, [bar("2024-01-02")]) for i, t in enumerate(symbols)])
    jobs.load_bars(payloads, target, "run1")
    silver = _stored_silver(spark, target)
    assert sorted(r.ticker for r in silver.collect()) == sorted(symbols)
    assert sorted(r.ticker for r in _stored_gold(spark, target).collect()) == sorted(symbols)


def test_unlisted_loaded_ticker_gets_empty_gold(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    jobs.refresh_ticker_listing(_dimension(spark, ["AAA", "CCC"]), target)
    jobs.load_bars(bar_frame(spark, [bar_row(30, "CCC", [bar("2024-01-02")])]), target, "run1")
    assert _stored_gold(spark, target).where("ticker = 'CCC'").count() == 1
    # The listing drops CCC; reloading CCC must leave no stale gold rows.
    jobs.refresh_ticker_listing(
        listing_frame(spark, [listing_row(2, [element("AAA")], minutes=10)]), target)
    jobs.load_bars(bar_frame(spark, [bar_row(31, "CCC", [bar("2024-01-03")], minutes=20)]), target, "run2")
    assert _stored_gold(spark, target).where("ticker = 'CCC'").count() == 0
    ledger = spark.read.parquet(target.load_ledger).where("run_id = 'run2'").collect()
    assert [(r.ticker, r.silver_rows, r.gold_rows, r.listed) for r in ledger] == [("CCC", 1, 0, False)]


def test_load_without_dimension_fails_after_silver(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    with pytest.raises(jobs.MissingDimension):
        jobs.load_bars(bar_frame(spark, [bar_row(40, "AAA", [bar("2024-01-02")])]), target, "run1")
    assert _stored_silver(spark, target).count() == 1


def test_load_without_usable_bars_writes_nothing(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    jobs.refresh_ticker_listing(_dimension(spark, ["AAA"]), target)
    empty = bar_frame(spark, [
        bar_row(50, "AAA", []),
        bar_row(51, "AAA", [], status=404),
        bar_row(52, "AAA", [], body='{"ticker": "AAA", "results": [{"c": "1.0"}]}'),  # corrupt on purpose
    ])
    assert not jobs.load_bars(empty, target, "run1")
    assert not (spark.read.parquet(target.dimension).count() == 0)
    quarantined = spark.read.parquet(target.quarantine).where("kind = 'bars'").collect()
    assert [(r.payload_id, r.reason) for r in quarantined] == [(52, "bad_type")]
    # Quarantine is idempotent across reruns.
    jobs.load_bars(empty, target, "run1")
    assert spark.read.parquet(target.quarantine).where("kind = 'bars'").count() == 1


def test_dimension_untouched_without_usable_page(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    jobs.refresh_ticker_listing(_dimension(spark, ["AAA", "BBB"]), target)
    bad = listing_frame(spark, [
        listing_row(3, [], minutes=5),
        listing_row(4, None, minutes=6, status=500),
        listing_row(5, None, minutes=7, body='{"results": [{"ticker": "Z", "active": "yes"}]}'),  # corrupt on purpose
    ])
    assert not jobs.refresh_ticker_listing(bad, target)
    assert spark.read.parquet(target.dimension).count() == 2


def test_clean_trades_partitioned_by_date(spark, scratch_dir, data_root):
    target = jobs.Lake(scratch_dir)
    trades = spark.read.parquet(f"{data_root}/odd/trades.parquet")
    jobs.store_clean_trades(trades, target)
    stored = spark.read.parquet(target.clean_trades)
    assert "trade_date" in stored.columns
    assert stored.count() == trades.select("trade_id").distinct().count()
    assert stored.groupBy("trade_id").count().where(F.col("count") > 1).count() == 0


def test_jobs_on_dirty_tables_store_what_queries_return(spark, scratch_dir, data_root):
    from tests.compare import normalized, same_rows
    from tickerlake.plans import queries as Q

    odd = f"{data_root}/odd"
    target = jobs.Lake(scratch_dir)
    assert jobs.refresh_ticker_listing(spark.read.parquet(f"{odd}/listing_payloads.parquet"), target)
    assert jobs.load_bars(spark.read.parquet(f"{odd}/bar_payloads.parquet"), target, "run1")

    def same(a, b):
        got, want = normalized([tuple(r) for r in a.collect()]), normalized([tuple(r) for r in b.collect()])
        assert len(got) == len(want) and not same_rows(got, want)

    silver_cols = [f.name for f in schemas.SILVER_BARS.fields]
    same(_stored_silver(spark, target).select(*silver_cols),
         Q.load_bars_silver(spark, odd))
    same(_stored_gold(spark, target).select(*schemas.GOLD_COLUMNS), Q.gold_bars(spark, odd))
    same(spark.read.parquet(target.dimension), Q.refresh_ticker_listing(spark, odd))
    ledger = spark.read.parquet(target.load_ledger).drop("run_id")
    same(ledger.select("ticker", "payload_id", "silver_rows", "gold_rows", "listed"),
         Q.ticker_load_ledger(spark, odd))
    quarantined = spark.read.parquet(target.quarantine).select("kind", "payload_id", "object_key", "reason")
    same(quarantined, Q.quarantine_corrupt_payloads(spark, odd))


def test_emptying_partitions_of_escaped_symbols(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    symbols = ["X:ABCUSD", "a/b", "A B", "Q=1", "T%", "0700", "É#"]
    jobs.refresh_ticker_listing(_dimension(spark, symbols), target)
    jobs.load_bars(bar_frame(spark, [bar_row(60 + i, t, [bar("2024-01-02")])
                                     for i, t in enumerate(symbols)]), target, "run1")
    assert _stored_gold(spark, target).count() == len(symbols)
    # A later listing lists none of them; reloading must empty every gold partition.
    jobs.refresh_ticker_listing(listing_frame(spark, [listing_row(9, [element("ZZZ")], minutes=10)]), target)
    jobs.load_bars(bar_frame(spark, [bar_row(80 + i, t, [bar("2024-01-03")], minutes=20)
                                     for i, t in enumerate(symbols)]), target, "run2")
    assert _stored_gold(spark, target).count() == 0
    silver = _stored_silver(spark, target)
    assert sorted(str(r.trade_date) for r in silver.collect()) == ["2024-01-03"] * len(symbols)


def test_recording_job_runs_twice_adds_nothing(spark, scratch_dir, data_root):
    from tickerlake.plans import queries as Q
    odd = f"{data_root}/odd"
    target = jobs.Lake(scratch_dir)
    polls = spark.read.parquet(f"{odd}/job_run_polls.parquet")
    events = spark.read.parquet(f"{odd}/bus_events.parquet")
    jobs.record_job_runs(polls, events, target)
    jobs.record_job_runs(polls, events, target)
    ledger = spark.read.parquet(target.path("ledger/job_runs"))
    tracked = Q.track_job_runs(spark, odd)
    assert ledger.count() == tracked.count() == ledger.select("job_run_id").distinct().count()
    got = {r.job_run_id: (r.final_state, r.input_key, r.detail) for r in ledger.collect()}
    want = {r.job_run_id: r.detail for r in Q.encode_completion_events(spark, odd).collect()}
    assert {k: v[2] for k, v in got.items()} == want


def test_completion_event_is_written_out_as_announced(spark):
    from tickerlake.operators import runs
    tracked = spark.createDataFrame([("jr_1", "bars_etl", "FAILED", 'bronzeLayer/"A"userData.json'), ("jr_2", "bars_etl", None, None)],
                                    "job_run_id string, job_name string, final_state string, input_key string")
    assert [tuple(r) for r in runs.encode_completion_events(tracked).orderBy("job_run_id").collect()] == [
        ("jr_1", "app.job_trigger", "JobCompletion",
         '{"job_name":"bars_etl","job_run_id":"jr_1","status":"FAILED","s3_key":"bronzeLayer/\\"A\\"userData.json"}'),
        ("jr_2", "app.job_trigger", "JobCompletion", '{"job_name":"bars_etl","job_run_id":"jr_2","status":null,"s3_key":null}')]


def test_a_load_reads_stored_silver_only_for_gold(spark, scratch_dir, monkeypatch):
    target = jobs.Lake(scratch_dir)
    jobs.refresh_ticker_listing(_dimension(spark, ["AAA", "AAA"]), target)
    reads, write = {}, lake.write_partitions

    def noted(rows, path, key):
        reads[path] = any(f"{target.silver_bars}/" in f for f in rows.inputFiles())
        write(rows, path, key)

    monkeypatch.setattr(lake, "write_partitions", noted)
    twice = bar_row(1, "AAA", [bar("2024-01-02"), bar("2024-01-03")])  # a payload that was delivered twice
    other = bar_row(2, "AAA", [bar("2024-01-04")], key="bronzeLayer/otheruserData.json")
    assert jobs.load_bars(bar_frame(spark, [twice, twice, other, bar_row(3, "", [bar("2024-01-02")]), bar_row(4, None, [bar("2024-01-02")])]), target, "run")
    assert reads == {target.silver_bars: False, target.gold_bars: True, target.load_ledger: False}
    ledger = {r.ticker: (r.silver_rows, r.gold_rows, r.listed) for r in spark.read.parquet(target.load_ledger).collect()}
    assert ledger == {"AAA": (5, 10, True), "": (1, 0, False)}
    assert _stored_silver(spark, target).where("ticker = 'AAA'").count() == 5
