"""From requests and a provider to stored tables. The provider's answers are made up."""

import datetime as dt
import json

from tests.payload_builders import bar, bar_doc, element
from tickerlake import schemas
from tickerlake.plans import jobs
from tickerlake.sources import lake
from tickerlake.sources.fetch import http_provider

REQUESTS = "request_id long, submitted_at timestamp, startDate string, endDate string, tickerName string"


def request(request_id, ticker, start="2024-01-01", end="2024-01-31", minutes=0):
    at = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    return request_id, at, start, end, ticker


def listing_pages(tickers, size, broken_at=None):
    """A provider of listing pages that are linked by a cursor."""
    def get(url):
        at = int(url.split("cursor=")[1]) if "cursor=" in url else 0
        if at == broken_at:
            return 500, None, "server error"
        page = {"results": [element(t) for t in tickers[at:at + size]]}
        if at + size < len(tickers):
            page["next_url"] = f"https://provider.invalid/v3/reference/tickers?cursor={at + size}"
        return 200, json.dumps(page), None
    return http_provider(get, 1)


def stored_tickers(spark, target):
    stored = lake.read_or_none(spark, target.dimension, schemas.DIMENSION)
    return None if stored is None else sorted(r.ticker for r in stored.collect())


def test_listing_replaces_the_dimension_only_when_complete(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    assert jobs.fetch_full_listing(spark, listing_pages(["A", "B", "B", "C", ""], 2), target, 1, page_size=2)
    assert stored_tickers(spark, target) == ["", "A", "B", "B", "C"]
    urls = [r.page_url.split("?")[1] for r in jobs.fetched_listing(spark, target, 1).orderBy("ticker").collect()]
    first = "market=stocks&active=true&limit=2&sort=ticker"
    assert urls == ["cursor=4", first, *sorted([first, "cursor=2"], reverse=True), "cursor=2"]
    assert not jobs.fetch_full_listing(spark, listing_pages(["X", "Y", "Z"], 2, broken_at=2), target, 2, page_size=2)
    assert not jobs.fetch_full_listing(spark, listing_pages([], 2), target, 3, page_size=2)
    endless = http_provider(lambda url: (200, json.dumps({"results": [element("E")], "next_url": "https://provider.invalid/x"}), None), 1)
    assert not jobs.fetch_full_listing(spark, endless, target, 4)
    assert stored_tickers(spark, target) == ["", "A", "B", "B", "C"]


def test_a_corrupt_page_is_quarantined_and_the_dimension_stays(spark, scratch_dir):
    target = jobs.Lake(scratch_dir)
    assert jobs.fetch_full_listing(spark, listing_pages(["A"], 2), target, 1)
    more = "https://provider.invalid/v3/reference/tickers?cursor=1"
    pages = http_provider(lambda url: (200, json.dumps(  # a ticker as a number, on purpose
        {"results": [element("B")]} if url == more else {"results": [element(7)], "next_url": more}), None), 1)
    assert not jobs.fetch_full_listing(spark, pages, target, 2)
    assert stored_tickers(spark, target) == ["A"]
    assert [r.reason for r in spark.read.parquet(target.quarantine).collect()] == ["bad_type"]


def test_requests_become_gold_in_one_run(spark, scratch_dir):
    target = jobs.Lake(f"{scratch_dir}/lake")
    calls = f"{scratch_dir}/calls"

    def get(url):
        with open(calls, "a") as log:
            log.write(url + "\n")
        ticker, start = url.split("/ticker/")[1].split("/")[0], url.split("/day/")[1][:10]
        if ticker == "DOWN":
            raise ConnectionError("refused")
        if ticker == "BAD":
            return 200, '{"ticker": "BAD", "results": [{"c": "1"}]}', None  # a price as text, on purpose
        return 200, bar_doc(ticker, [bar(start), bar(start)]), None

    provider = http_provider(get, 2)
    requests = spark.createDataFrame([
        request(1, "AAA", start="2024-01-05", minutes=9), request(2, "AAA", start="2024-01-02"), request(3, "AAA", start="2024-01-05"),
        request(4, "DOWN"), request(5, "BAD"), request(6, "UNLISTED"), request(7, "AAA", start="2024-02-30x"), request(8, None)], REQUESTS)
    assert jobs.fetch_full_listing(spark, listing_pages(["AAA", "BAD", "AAA"], 10), target, 1)
    for _ in range(2):  # the repeated run finds its answers landed
        assert jobs.load_requested_tickers(requests, provider, target, 1)
        gold = [(r.ticker, str(r.trade_date)) for r in jobs.stored_gold(spark, target).collect()]
        assert gold == [("AAA", "2024-01-05")] * 4  # two bars, two listings, of the latest request
    urls = open(calls).read().split()
    assert len(urls) == len(set(urls)) == 5

    landed = {r.request_id: r for r in jobs.read_bronze(spark, target.path("bronze/bars")).collect()}
    assert set(landed) == {1, 2, 3, 4, 5, 6} and len({r.payload_id for r in landed.values()}) == 6
    assert landed[4].http_status is None and "refused" in landed[4].error and landed[4].body is None
    assert landed[1].body == landed[3].body and landed[1].error is None
    assert len({r.fetched_at for r in landed.values()}) > 1
    assert [(r.object_key, r.reason) for r in spark.read.parquet(target.quarantine).collect()] == [("bronzeLayer/BADuserData.json", "bad_type")]
    assert spark.read.parquet(target.path("requests/verdicts")).count() == 8
    silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS)
    assert {r.ticker for r in silver.collect()} == {"AAA", "UNLISTED"}
    files = [r.file for r in spark.read.parquet(target.deletable_files).collect()]
    assert files and all("/bronze/bars/run=1/" in f for f in files)
    read = jobs.read_bronze(spark, target.path("bronze/bars/run=1")).select("_metadata.file_path").distinct().collect()
    assert sorted(files) == sorted(r.file_path for r in read)
