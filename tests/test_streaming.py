"""Streams over inputs split into several files, with a stop and a restart.

After all files are processed, each stream's stored result must equal the
batch query over the whole table.
"""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, duck, normalized, same_rows
from tickerlake import schemas
from tickerlake.plans import jobs, queries as Q
from tickerlake.sources import lake
from tickerlake.streaming import jobs as S


def _land(src: str, land: str, name: str, parts: int, reverse: bool = False) -> list[str]:
    """Split a table into `parts` files in row order; returns their paths (not yet landed)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks.reverse()
    os.makedirs(land, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(land, f"{name}-{i:03d}.tmp")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _publish(paths):
    for p in paths:
        os.replace(p, p[:-4] + ".parquet")


def _stream(spark, land, name):
    return (spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "*.parquet").parquet(land))


def _run_twice(spark, paths, start_query):
    """Publish half the files, run to completion, stop; publish the rest, resume."""
    half = len(paths) // 2
    _publish(paths[:half])
    q = start_query()
    q.awaitTermination()
    _publish(paths[half:])
    q = start_query()
    q.awaitTermination()
    assert q.exception() is None


def _same(a, b):
    got, want = normalized([tuple(r) for r in a.collect()]), normalized([tuple(r) for r in b.collect()])
    assert len(got) == len(want)
    assert not same_rows(got, want)


@pytest.fixture()
def odd(data_root):
    return f"{data_root}/odd"


def test_clean_trades_stream_equals_batch(spark, scratch_dir, odd):
    land = f"{scratch_dir}/land"
    paths = _land(f"{odd}/trades.parquet", land, "trades", 6)
    store, ckpt = f"{scratch_dir}/clean", f"{scratch_dir}/ckpt"
    _run_twice(spark, paths, lambda: S.clean_trades_stream(_stream(spark, land, "trades"), store, ckpt, True))
    stored = spark.read.parquet(store).select(*schemas.TRADE_COLUMNS)
    _same(stored, Q.clean_trades(spark, odd))


def test_daily_bars_stream_equals_batch(spark, scratch_dir, odd):
    land = f"{scratch_dir}/land"
    paths = _land(f"{odd}/trades.parquet", land, "trades", 5)
    ckpt = f"{scratch_dir}/ckpt"
    _run_twice(spark, paths, lambda: S.daily_bars_stream(
        _stream(spark, land, "trades"), f"{scratch_dir}/clean", f"{scratch_dir}/bars", ckpt, True))
    bars = spark.read.parquet(f"{scratch_dir}/bars").select(*[f.name for f in schemas.SILVER_BARS.fields])
    _same(bars, Q.daily_bars(spark, odd))


def test_validate_requests_stream_equals_batch(spark, scratch_dir, odd):
    land = f"{scratch_dir}/land"
    paths = _land(f"{odd}/ticker_requests.parquet", land, "ticker_requests", 4)
    _run_twice(spark, paths, lambda: S.validate_requests_stream(
        _stream(spark, land, "ticker_requests"), f"{scratch_dir}/v", f"{scratch_dir}/ckpt", available_now=True))
    _same(spark.read.parquet(f"{scratch_dir}/v"), Q.validate_requests(spark, odd))


def test_route_events_stream_equals_batch(spark, scratch_dir, odd):
    land = f"{scratch_dir}/land"
    paths = _land(f"{odd}/bus_events.parquet", land, "bus_events", 4, reverse=True)
    _run_twice(spark, paths, lambda: S.route_events_stream(
        _stream(spark, land, "bus_events"), f"{scratch_dir}/d", f"{scratch_dir}/ckpt", True))
    stored = spark.read.parquet(f"{scratch_dir}/d").select("event_id", "event_time", "s3_key", "route")
    _same(stored, Q.dispatch_bronze_events(spark, odd))


def test_run_notifications_stream_keeps_one_row_per_run(spark, scratch_dir, odd):
    land = f"{scratch_dir}/land"
    paths = _land(f"{odd}/bus_events.parquet", land, "bus_events", 4, reverse=True)
    _run_twice(spark, paths, lambda: S.run_notifications_stream(
        _stream(spark, land, "bus_events"), f"{scratch_dir}/o", f"{scratch_dir}/ckpt", True))
    cols = ["job_run_id", "job_name", "state", "event_id", "subject", "message"]
    stored = S.current_notifications(spark, f"{scratch_dir}/o").select(*cols)
    assert_same_rows(stored, duck(odd), S.STREAM_RUN_NOTIFICATIONS_SQL)
    assert stored.count() == stored.select("job_run_id").distinct().count()


def test_lake_refresh_stream_equals_batch_gold(spark, scratch_dir, odd):
    land_l, land_b = f"{scratch_dir}/land_l", f"{scratch_dir}/land_b"
    # Bars arrive newest first, so older payloads land after newer ones.
    lp = _land(f"{odd}/listing_payloads.parquet", land_l, "listing_payloads", 3)
    bp = _land(f"{odd}/bar_payloads.parquet", land_b, "bar_payloads", 4, reverse=True)
    target = jobs.Lake(f"{scratch_dir}/lake")

    def start():
        return S.lake_refresh_stream(_stream(spark, land_l, "listing_payloads"),
                                     _stream(spark, land_b, "bar_payloads"),
                                     target, f"{scratch_dir}/ckpt", True)

    _publish(lp[:1] + bp[:2])
    start().awaitTermination()
    _publish(lp[1:] + bp[2:])
    q = start()
    q.awaitTermination()
    assert q.exception() is None
    gold = jobs.stored_gold(spark, target)
    _same(gold, Q.gold_bars(spark, odd))
    silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS)
    _same(silver.select(*[f.name for f in schemas.SILVER_BARS.fields]), Q.load_bars_silver(spark, odd))


def test_refresh_batch_replay_is_idempotent(spark, scratch_dir):
    from pyspark.sql import functions as F
    from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row

    target = jobs.Lake(f"{scratch_dir}/lake")
    listing = listing_frame(spark, [listing_row(1, [element("AAA"), element("BBB")])])
    first = bar_frame(spark, [bar_row(10, "AAA", [bar("2024-01-02")], key="bronzeLayer/k1userData.json")])
    # The same key later carries another ticker (made-up refetch).
    second = bar_frame(spark, [bar_row(11, "BBB", [bar("2024-01-03")], key="bronzeLayer/k1userData.json",
                                       minutes=5)])

    def batch(listing_df, bars_df):
        empty_l = listing_frame(spark, [])
        return S.payload_stream(listing_df if listing_df is not None else empty_l, bars_df)

    S.refresh_batch(batch(listing, first), target)
    S.refresh_batch(batch(None, second), target)
    S.refresh_batch(batch(None, second), target)  # replay of batch 1
    gold = jobs.stored_gold(spark, target)
    assert sorted((r.ticker, str(r.trade_date)) for r in gold.collect()) == [("BBB", "2024-01-03")]
    silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS)
    assert silver.where(F.col("ticker") == "AAA").count() == 0


def test_route_stream_launches_each_routed_event_once(spark, scratch_dir, odd):
    land = f"{scratch_dir}/land"
    paths = _land(f"{odd}/bus_events.parquet", land, "bus_events", 4, reverse=True)
    marks = f"{scratch_dir}/launched"
    os.makedirs(marks)

    def launch(job, key, event_id):  # stands in for a job launcher; records each start
        with open(os.path.join(marks, f"{event_id}-{job}"), "a") as f:
            f.write("x")

    _run_twice(spark, paths, lambda: S.route_events_stream(
        _stream(spark, land, "bus_events"), f"{scratch_dir}/d", f"{scratch_dir}/ckpt", True, launch))
    expected = {f"{r.event_id}-{r.route}" for r in Q.dispatch_bronze_events(spark, odd).collect()
                if r.route in ("listing_etl", "bars_etl")}
    assert set(os.listdir(marks)) == expected
    assert all(open(os.path.join(marks, m)).read() == "x" for m in expected)


def test_bronze_stream_sorts_payloads_by_key_and_resumes(spark, scratch_dir):
    """Odd tickers, unknown keys and late payloads; the stored tables equal a batch load."""
    from pyspark.sql import functions as F
    from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row
    from tickerlake.operators import bars as B, listing as L
    from tickerlake.sources.files import land_bronze, stream_bronze

    listing = listing_frame(spark, [listing_row(1, [element(""), element("AAA"), element("GONE")]),
                                    listing_row(2, [element(""), element("AAA", name="renamed"), element("AAA")], minutes=7)])
    payloads = bar_frame(spark, [
        bar_row(10, "AAA", [bar("2024-01-02")], minutes=5), bar_row(11, "AAA", [bar("2024-01-03")]), bar_row(12, "", [bar("2024-01-04")]),
        bar_row(13, None, [bar("2024-01-05")]), bar_row(14, "GONE", [bar("2024-01-06")]), bar_row(15, "AAA", [], minutes=9)])
    other = bar_frame(spark, [bar_row(20, "AAA", [bar("2024-01-09")], key="bronzeLayer/AAAuserdata.json")])
    target, landing = jobs.Lake(f"{scratch_dir}/lake"), f"{scratch_dir}/landing"

    def refresh():
        query = S.bronze_refresh_stream(stream_bronze(spark, landing), target, f"{scratch_dir}/ckpt", True)
        query.awaitTermination()
        assert query.exception() is None

    for part in ("payload_id IN (1, 10, 12, 14)", "payload_id NOT IN (1, 10, 12, 14)"):
        for table in (payloads, listing, other):
            land_bronze(table.where(part).coalesce(1), landing)
        refresh()
    silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS)
    _same(silver, B.load_bars_silver(payloads))
    assert {r.ticker for r in silver.collect()} == {"AAA", "", None, "GONE"}
    _same(jobs.stored_gold(spark, target), B.gold_bars(L.refresh_ticker_listing(listing), B.load_bars_silver(payloads)))
    assert [(r.payload_id, r.reason) for r in spark.read.parquet(target.rejected).collect()] == [(20, "unknown_key")]
    batch = jobs.Lake(f"{scratch_dir}/batch")
    jobs.refresh_ticker_listing(listing, batch)
    jobs.load_bars(payloads, batch, "run")
    _same(lake.read_tickers(spark, batch.silver_bars, schemas.SILVER_BARS), silver)
    _same(jobs.stored_gold(spark, batch), jobs.stored_gold(spark, target))


def test_launches_are_logged_and_started_once(spark, scratch_dir, odd):
    land, marks = f"{scratch_dir}/land", f"{scratch_dir}/launched"
    os.makedirs(marks)

    def launch(job, key, event_id):  # stands in for a job launcher; records each start
        with open(os.path.join(marks, f"{event_id}-{job}"), "a") as f:
            f.write("x")

    paths = _land(f"{odd}/bus_events.parquet", land, "bus_events", 3)
    again = _land(f"{odd}/bus_events.parquet", land, "copies", 1)  # every event arrives once more
    _run_twice(spark, paths + again, lambda: S.launches_stream(
        _stream(spark, land, "bus_events"), f"{scratch_dir}/log", f"{scratch_dir}/ckpt", launch, True))
    expected = Q.dispatch_bronze_events(spark, odd).where("route IN ('listing_etl', 'bars_etl')").select("event_id", "route", "s3_key")
    _same(S.read_launches(spark, f"{scratch_dir}/log"), expected)
    assert set(os.listdir(marks)) == {f"{r.event_id}-{r.route}" for r in expected.collect()}
    assert all(open(os.path.join(marks, m)).read() == "x" for m in os.listdir(marks))


def _folders(frame) -> set[str]:
    """The lake's tables that a frame reads: the first two folders of each, below the lake."""
    return {"/".join(f.split("/lake/")[1].split("/")[:2]) for f in frame.inputFiles()}


def _read_by_writes(monkeypatch) -> list[tuple[str, set[str], set[str]]]:
    """Gets, for each table written per ticker, what its rows and the list of its tickers are read from."""
    reads, write = [], lake.write_tickers

    def noted(rows, path, loaded):
        reads.append((path.split("/lake/")[1], _folders(rows), _folders(loaded)))
        write(rows, path, loaded)

    monkeypatch.setattr(lake, "write_tickers", noted)
    return reads


def test_a_later_batch_merges_bars_without_a_copy_and_lists_tickers_once(spark, scratch_dir, monkeypatch):
    from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row

    target = jobs.Lake(f"{scratch_dir}/lake")
    keys = [f"bronzeLayer/{k}userData.json" for k in "xyz"]
    first = bar_frame(spark, [bar_row(i, t, [bar("2024-01-02")], key=k) for i, t, k in zip((1, 2, 3), ("AAA", "AAA", "BBB"), keys)])
    S.refresh_batch(S.payload_stream(listing_frame(spark, [listing_row(1, [element("AAA"), element("BBB")])]), first), target)
    reads = _read_by_writes(monkeypatch)
    renamed = listing_frame(spark, [listing_row(2, [element("AAA"), element("BBB", name="renamed")], minutes=5)])
    # One of two documents of a ticker is replaced; it arrives twice.
    again = bar_frame(spark, [bar_row(4, "AAA", [bar("2024-01-03")], key=keys[0], minutes=5)] * 2)
    S.refresh_batch(S.payload_stream(renamed, again), target)
    assert reads == [("silver/bars", {"silver/bars", "state/_new_documents"}, {"state/_affected_tickers"}),
                     ("gold/bars", {"silver/bars"}, {"state/_gold_tickers"})]
    gold = [(r.ticker, r.name, str(r.trade_date)) for r in jobs.stored_gold(spark, target).collect()]
    assert sorted(gold) == [("AAA", "AAA Corp", "2024-01-02"), ("AAA", "AAA Corp", "2024-01-03"), ("BBB", "renamed", "2024-01-02")]


def test_the_first_dimension_reads_silver_once_for_gold(spark, scratch_dir, monkeypatch):
    from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row

    listing = listing_frame(spark, [listing_row(1, [element("AAA"), element("OLD")])])
    # The last document is corrupt on purpose.
    new = bar_frame(spark, [bar_row(1, "AAA", [bar("2024-01-02")]), bar_row(2, None, [bar("2024-01-02")]), bar_row(3, "BAD", [], body="{")])
    reads = _read_by_writes(monkeypatch)
    together = jobs.Lake(f"{scratch_dir}/1/lake")
    S.refresh_batch(S.payload_stream(listing, new), together)
    assert reads[-1] == ("gold/bars", {"silver/bars"}, {"state/_affected_tickers"})
    assert [(r.payload_id, r.reason) for r in spark.read.parquet(together.quarantine).collect()] == [(3, "not_json")]
    assert [r.ticker for r in jobs.stored_gold(spark, together).collect()] == ["AAA"]

    later = jobs.Lake(f"{scratch_dir}/2/lake")
    S.refresh_batch(S.payload_stream(listing_frame(spark, []), bar_frame(spark, [bar_row(4, "OLD", [bar("2024-01-02")])])), later)
    S.refresh_batch(S.payload_stream(listing, new), later)  # bars stored before have waited for the dimension
    assert reads[-1] == ("gold/bars", {"silver/bars"}, {"state/_gold_tickers"})
    assert sorted(r.ticker for r in jobs.stored_gold(spark, later).collect()) == ["AAA", "OLD"]
