"""Batch jobs that refresh the lake: dimension, silver and gold bars, ledgers.

Layout under a lake root (all Parquet):

* ``silver/tickers``: the ticker dimension, one snapshot;
* ``silver/bars``: silver daily bars, one partition per ticker (see lake.write_tickers);
* ``silver/merged_bars``: complete daily series, stored alike;
* ``gold/bars``: enriched bars, stored alike;
* ``quarantine/payloads``: corrupt payloads kept whole, partitioned by kind;
* ``ledger/loads``: per-ticker load ledger, partitioned by run_id;
* ``bronze``: fetched payloads as they came, with a folder for each run;
* ``requests/verdicts`` and ``ledger/deletable_files``: what a run decided, and landed files it no longer needs;
* ``clean/trades``: distinct trade prints, partitioned by UTC trade date.
"""

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas, settings
from tickerlake.functions.time import utc_date
from tickerlake.operators import bars as B
from tickerlake.operators import listing as L
from tickerlake.operators import requests as R
from tickerlake.operators import runs as RU
from tickerlake.operators import trades as TR
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.operators.series import merged_bar_history
from tickerlake.sources import lake
from tickerlake.sources import payloads as P
from tickerlake.sources.fetch import Provider, fetch_payloads
from tickerlake.sources.files import land_once, landed_files, read_bronze


@dataclass(frozen=True)
class Lake:
    """Paths of the lake's tables under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def dimension(self) -> str:
        return self.path("silver/tickers")

    @property
    def silver_bars(self) -> str:
        return self.path("silver/bars")

    @property
    def merged_bars(self) -> str:
        return self.path("silver/merged_bars")

    @property
    def gold_bars(self) -> str:
        return self.path("gold/bars")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine/payloads")

    @property
    def rejected(self) -> str:
        return self.path("quarantine/unknown_keys")

    @property
    def load_ledger(self) -> str:
        return self.path("ledger/loads")

    @property
    def job_runs(self) -> str:
        return self.path("ledger/job_runs")

    @property
    def deletable_files(self) -> str:
        return self.path("ledger/deletable_files")

    @property
    def clean_trades(self) -> str:
        return self.path("clean/trades")


def stored_gold(spark: SparkSession, target: Lake) -> DataFrame:
    """The stored gold bars; no rows before the first are written."""
    gold = lake.read_tickers(spark, target.gold_bars, schemas.GOLD)
    return (spark.createDataFrame([], schemas.GOLD) if gold is None else gold).select(*schemas.GOLD_COLUMNS)


class MissingDimension(RuntimeError):
    """Gold cannot be built before a ticker dimension is stored."""


def quarantine_payloads(payloads: DataFrame, catalog: DataFrame, kind: str, target: Lake) -> None:
    """Append corrupt payloads, whole, to the quarantine table.

    The catalog already holds each payload's decode state, so the corrupt
    bodies are fetched by payload_id without parsing anything again. While the
    corrupt ones are few, their ids are broadcast and no other body is shuffled. Rows
    already quarantined (same kind and payload_id) are not added again, so
    rerunning a load adds nothing.
    """
    corrupt = broadcast_if_small(catalog.where(F.col("state").isin("not_json", "bad_type"))
                                 .select("payload_id", F.col("state").alias("reason")).distinct())
    bad = (payloads.join(corrupt, "payload_id")
           .select(F.lit(kind).alias("kind"), "payload_id", "object_key", "fetched_at",
                   "http_status", "reason", "body"))
    stored = lake.read_or_none(payloads.sparkSession, target.quarantine)
    if stored is not None:
        bad = bad.join(stored.where(F.col("kind") == kind).select("payload_id"), "payload_id", "left_anti")
    lake.append(bad, target.quarantine, partition_by="kind")


def _narrow_catalog(decoded: DataFrame, *keep: str,
                    latest_by: tuple[str, ...] = ("fetched_at", "payload_id")) -> tuple[DataFrame, DataFrame]:
    """The per-payload catalog (one parse of every body) and the winners, both kept.

    Both are narrow (no body), so keeping them is cheap, and every later step
    of a job reads them instead of parsing all bodies again.
    """
    catalog = P.catalog(decoded, *keep).persist(StorageLevel.MEMORY_AND_DISK)
    winners = P.latest_usable(catalog, latest_by).persist(StorageLevel.MEMORY_AND_DISK)
    return catalog, winners


def refresh_ticker_listing(listing_payloads: DataFrame, target: Lake) -> bool:
    """Decode listing pages, quarantine corrupt ones, replace the dimension.

    The dimension is left untouched when no usable page exists. Returns
    whether the dimension was replaced.
    """
    catalog, winners = _narrow_catalog(P.decode_listing(listing_payloads))
    try:
        quarantine_payloads(listing_payloads, catalog, "listing", target)
        if lake.is_empty(winners):
            return False
        chosen = P.decode_listing(P.winning_bodies(listing_payloads, winners)).where(F.col("state") == "ok")
        dimension = chosen.select(F.inline("results")).select(*L.DIMENSION_COLUMNS)
        lake.write_snapshot(schemas.conform(dimension, schemas.DIMENSION), target.dimension)
        return True
    finally:
        winners.unpersist()
        catalog.unpersist()


def load_bars(bar_payloads: DataFrame, target: Lake, run_id: str,
              max_broadcast_rows: int = settings.MAX_BROADCAST_ROWS,
              latest_by: tuple[str, ...] = ("fetched_at", "payload_id")) -> bool:
    """Load bar documents into silver and gold, and record the run ledger.

    Per object key the last usable document with bars by ``latest_by`` wins. Silver and gold are
    replaced only for the tickers loaded. A loaded ticker
    without a listing keeps no gold rows. A load without usable
    bars writes nothing. The run fails, after silver is written, when no
    dimension is stored. Returns whether anything was loaded.

    Every body is parsed once for the catalog; only the winning bodies are
    parsed a second time, to write silver. Gold reads silver back from
    storage; the ledger counts its bars by the catalog.
    """
    spark = bar_payloads.sparkSession
    own_order = [c for c in latest_by if c not in ("fetched_at", "payload_id", "request_id")]
    catalog, winners = _narrow_catalog(P.decode_bars(bar_payloads), *own_order, latest_by=latest_by)
    try:
        quarantine_payloads(bar_payloads, catalog, "bars", target)
        if lake.is_empty(winners):
            return False
        loaded = winners.select(F.col("doc_ticker").alias("ticker")).distinct()
        decoded = P.decode_bars(P.winning_bodies(bar_payloads, winners)).where(F.col("state") == "ok")
        silver = schemas.conform(B.bar_rows(decoded, "object_key"), schemas.STORED_SILVER)
        lake.write_tickers(silver, target.silver_bars, loaded)

        dimension = lake.read_or_none(spark, target.dimension, schemas.DIMENSION)
        if dimension is None:
            raise MissingDimension(f"no ticker dimension stored at {target.dimension}")
        stored_silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS, loaded)
        gold = schemas.conform(B.gold_bars(dimension, stored_silver, max_broadcast_rows), schemas.GOLD)
        lake.write_tickers(gold, target.gold_bars, loaded)

        documents = P.winning_bodies(catalog, winners).where(F.col("state") == "ok").withColumnRenamed("doc_ticker", "ticker")
        ledger = (B.ticker_load_ledger(winners, documents, dimension, F.sum("elements"))
                  .withColumn("run_id", F.lit(run_id)))
        lake.write_partitions(ledger, target.load_ledger, "run_id")
        return True
    finally:
        winners.unpersist()
        catalog.unpersist()


# Fetching ----------------------------------------------------------------------------

def fetch_requested(requests: DataFrame, provider: Provider, target: Lake, run: int,
                    base_url: str = settings.PROVIDER_BASE_URL, as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Fetch the bars that valid requests ask for, land every outcome, and return the landed rows.

    Nothing after this fetches again: a repeated run reads what its number has landed.
    """
    fetched = fetch_payloads(R.fetches(requests, run, base_url, as_of), provider)
    return land_once(fetched, _bars_folder(target, run))


def _bars_folder(target: Lake, run: int) -> str:
    return target.path(f"bronze/bars/run={run}")


def fetch_full_listing(spark: SparkSession, provider: Provider, target: Lake, run: int,
                       base_url: str = settings.PROVIDER_BASE_URL,
                       page_size: int = settings.MAX_TICKERS_PER_LISTING) -> bool:
    """Fetch every page of the provider's listing, then replace the ticker dimension with them.

    Each page lands in bronze before the next is asked for; only its link to that comes
    to the driver. All pages are decoded together after the last. The stored dimension stays if a page
    fails, can't be decoded or is linked twice, and if all pages are empty. Returns whether it was replaced.
    """
    url: str | None = R.listing_url(base_url, page_size)
    seen: set[str] = set()
    link = F.from_json("body", "next_url string", P.JSON_OPTIONS)["next_url"].alias("next_url")
    while url and url not in seen and len(seen) < settings.MAX_LISTING_PAGES:
        number = run * settings.MAX_LISTING_PAGES + len(seen)
        key = f"{settings.BRONZE_PREFIX}{len(seen)}/{settings.LISTING_KEY_SUFFIX}"
        # One row in one partition, so that asking for a page shuffles nothing.
        asked = spark.range(number, number + 1, 1, 1).select(
            F.col("id").alias("payload_id"), F.lit(None).cast("long").alias("request_id"), F.lit(key).alias("object_key"), F.lit(url).alias("url"))
        page = land_once(fetch_payloads(asked, provider), f"{_listing_folder(target, run)}/page={len(seen)}")
        seen.add(url)
        url = page.select(link).first().next_url
    pages = read_bronze(spark, _listing_folder(target, run))
    decoded = P.decode_listing(pages)
    if not lake.is_empty(decoded.where(F.col("state") != "ok")):
        quarantine_payloads(pages, P.catalog(decoded), "listing", target)
        return False
    listed = fetched_listing(spark, target, run)
    if url or lake.is_empty(listed):
        return False
    lake.write_snapshot(schemas.conform(listed.drop("page_url"), schemas.DIMENSION), target.dimension)
    return True


def _listing_folder(target: Lake, run: int) -> str:
    return target.path(f"bronze/listing/run={run}")


def fetched_listing(spark: SparkSession, target: Lake, run: int) -> DataFrame:
    """Every element of the pages that a listing run landed, with the URL of its page."""
    pages = P.decode_listing(read_bronze(spark, _listing_folder(target, run))).where(F.col("state") == "ok")
    return pages.select(F.col("url").alias("page_url"), F.inline("results")).select("page_url", *L.DIMENSION_COLUMNS)


def load_requested_tickers(requests: DataFrame, provider: Provider, target: Lake, run: int,
                           base_url: str = settings.PROVIDER_BASE_URL, as_of: str = settings.DEFAULT_AS_OF) -> bool:
    """From requests as typed to stored silver and gold bars, against the stored dimension.

    Stores a verdict for every request, lands every answer and failure, quarantines corrupt
    documents and loads the others; of the documents of a ticker, that of the latest request wins, in
    whatever order answers arrive. Once gold is written, the files that the run landed are listed as
    safe to delete. A run can be repeated after a failure. Returns whether any bars were loaded.
    """
    lake.write_partitions(R.validate_requests(requests, as_of).withColumn("run", F.lit(run)), target.path("requests/verdicts"), "run")
    landed = fetch_requested(requests, provider, target, run, base_url, as_of)
    submitted = requests.select("request_id", "submitted_at")
    loaded = load_bars(landed.join(submitted, "request_id"), target, str(run), latest_by=("submitted_at", "request_id"))
    files = landed_files(requests.sparkSession, _bars_folder(target, run)).withColumn("run", F.lit(run))
    lake.write_partitions(files, target.deletable_files, "run")
    return loaded


def store_merged_history(bar_payloads: DataFrame, target: Lake) -> None:
    """Store the complete daily series, merged from every fetch, per ticker."""
    lake.write_tickers(merged_bar_history(bar_payloads), target.merged_bars)


def store_clean_trades(trades: DataFrame, target: Lake) -> None:
    """Write distinct prints partitioned by UTC trade date (dates in the input replaced)."""
    clean = TR.clean_trades(trades).withColumn("trade_date", utc_date("traded_at"))
    lake.write_partitions(clean, target.clean_trades, "trade_date")


def store_gold_bars_from_trades(trades: DataFrame, dimension: DataFrame, path: str) -> None:
    """Write daily bars built from prints, enriched, partitioned by ticker."""
    lake.write_tickers(TR.gold_bars_from_trades(dimension, TR.daily_bars(trades)), path)


JOB_RUNS = ("job_run_id", "job_name", "final_state", "timed_out", "input_key", "output_key", "detail")


def record_job_runs(polls: DataFrame, events: DataFrame, target: Lake, buckets: int = 16) -> DataFrame:
    """Record each run's outcome and completion event in the run ledger.

    The ledger is keyed by job_run_id: recording the same runs again, or a
    retried job, replaces their rows instead of adding any. Returns the
    rows recorded.
    """
    tracked = RU.track_job_runs(polls, events)
    events_out = RU.encode_completion_events(tracked)
    rows = (tracked.join(events_out, "job_run_id")
            .withColumn("recorded_at", F.current_timestamp()))
    return lake.upsert_latest(rows, target.job_runs, ["job_run_id"], ["recorded_at"], buckets)
