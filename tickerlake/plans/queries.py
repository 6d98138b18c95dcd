"""Named queries over a folder of raw input tables.

Each function takes a SparkSession and the folder holding the input tables
(one Parquet file per table, named after it) and returns a DataFrame. They
compose the operators; jobs that also write the lake are in plans.jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.lineage import work_folder
from tickerlake.operators import bars as B
from tickerlake.operators import events as E
from tickerlake.operators import listing as L
from tickerlake.operators import payloads as PR
from tickerlake.operators import periods as PD
from tickerlake.operators import point_in_time as PT
from tickerlake.operators import requests as R
from tickerlake.operators import retention as RT
from tickerlake.operators import runs as RU
from tickerlake.operators import series as SR
from tickerlake.operators import suggestions as SG
from tickerlake.operators import tracing as TC
from tickerlake.operators import trades as TR
from tickerlake.plans import jobs
from tickerlake.sources import lake
from tickerlake.sources import payloads as P
from tickerlake.sources.tables import read_table


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.refresh_ticker_listing(read_table(spark, tables_dir, "listing_payloads"))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.load_bars_silver(read_table(spark, tables_dir, "bar_payloads"))


# Ticker dimension -------------------------------------------------------------------

def refresh_ticker_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker dimension from the latest usable listing page per key."""
    return _dimension(spark, tables_dir)


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every usable listing page, with its fetch."""
    return L.listing_history(read_table(spark, tables_dir, "listing_payloads"))


def active_stocks(spark: SparkSession, tables_dir: str, market: str = "stocks") -> DataFrame:
    """Active dimension rows of one market."""
    return L.active_stocks(_dimension(spark, tables_dir), market)


def top_tickers(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first n dimension rows by ticker."""
    return L.top_tickers(_dimension(spark, tables_dir), n)


def answer_listing_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A listing request answered from the dimension: active stocks, first 1,000."""
    return L.answer_listing_request(_dimension(spark, tables_dir))


def duplicate_listed_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers listed more than once in the dimension."""
    return L.duplicate_listed_tickers(_dimension(spark, tables_dir))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers added, removed or changed between consecutive pages of a key."""
    return L.listing_changes(read_table(spark, tables_dir, "listing_payloads"))


def ticker_attribute_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each ticker was listed with which attributes."""
    return PD.ticker_attribute_periods(read_table(spark, tables_dir, "listing_payloads"))


def issuer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers grouped by shared cik or composite_figi across all listing fetches."""
    return L.issuer_groups(L.listing_history(read_table(spark, tables_dir, "listing_payloads")))


# Silver and gold bars ---------------------------------------------------------------

def load_bars_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bars from the latest usable bar document per key."""
    return _silver(spark, tables_dir)


def bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar of every usable bar document, with its fetch."""
    return B.bar_history(read_table(spark, tables_dir, "bar_payloads"))


def gold_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bars enriched with the listing attributes of their ticker."""
    return B.gold_bars(_dimension(spark, tables_dir), _silver(spark, tables_dir))


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tickers present in the silver bars."""
    return B.distinct_tickers(_silver(spark, tables_dir))


def first_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest ticker of the load, as a run label."""
    return B.first_ticker(_silver(spark, tables_dir))


def preview_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five silver bars under a total order."""
    return B.preview_bars(_silver(spark, tables_dir), 5)


def bars_in_range(spark: SparkSession, tables_dir: str, ticker: str = "QVRN",
                  start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    """One ticker's silver bars inside an inclusive date range."""
    return B.bars_in_range(_silver(spark, tables_dir), ticker, start, end)


def bar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the span of its silver bars and the weekdays without a bar."""
    return B.bar_coverage(_silver(spark, tables_dir))


def invalid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bars that break a price or volume law."""
    return B.invalid_bars(_silver(spark, tables_dir))


def exchange_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and active tickers per primary exchange, from gold."""
    return B.exchange_daily_volume(gold_bars(spark, tables_dir))


def unmatched_bar_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded tickers the listing does not know."""
    return B.unmatched_bar_tickers(_silver(spark, tables_dir), _dimension(spark, tables_dir))


def ticker_load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded ticker: document used, silver and gold rows, listed or not."""
    bar_payloads = read_table(spark, tables_dir, "bar_payloads")
    winners, decoded = B.chosen_documents(bar_payloads)
    return B.ticker_load_ledger(winners, B.bar_rows(decoded), _dimension(spark, tables_dir))


def merged_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete daily series of every ticker, merged from every fetch; stored, then read back."""
    target = jobs.Lake(work_folder(spark, "merged_bars"))
    payloads = read_table(spark, tables_dir, "bar_payloads")
    jobs.store_merged_history(payloads, target)
    return lake.read_tickers(spark, target.merged_bars, SR.merged_bar_history(payloads).schema)


def bar_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars that the provider changed between two fetches, as after a split."""
    return SR.bar_restatements(read_table(spark, tables_dir, "bar_payloads"))


def point_in_time_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete daily series with the listing attributes known on each day."""
    series = SR.merged_bar_history(read_table(spark, tables_dir, "bar_payloads"))
    return PT.point_in_time_gold(series, read_table(spark, tables_dir, "listing_payloads"))


def price_indicators(spark: SparkSession, tables_dir: str, window: int = 20) -> DataFrame:
    """Daily return and moving average price per ticker over its complete series."""
    return SR.price_indicators(SR.merged_bar_history(read_table(spark, tables_dir, "bar_payloads")), window)


def ticker_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total return, volatility and deepest fall per ticker over its complete series."""
    return SR.ticker_performance(SR.merged_bar_history(read_table(spark, tables_dir, "bar_payloads")))


# Trade prints -----------------------------------------------------------------------

def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trades")


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per ticker and UTC day from the distinct trade prints."""
    return TR.daily_bars(_trades(spark, tables_dir))


def clean_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade prints once each."""
    return TR.clean_trades(_trades(spark, tables_dir))


def late_trade_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600) -> DataFrame:
    """Per UTC trade date: late prints and the worst delay."""
    return TR.late_trade_report(_trades(spark, tables_dir), threshold_seconds)


def approx_distinct_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tickers traded per UTC day."""
    return TR.approx_distinct_tickers_per_day(_trades(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile price per ticker and day."""
    return TR.approx_price_quantiles(_trades(spark, tables_dir))


def reconcile_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider daily bars against bars rebuilt from prints."""
    return TR.reconcile_bars(_silver(spark, tables_dir), daily_bars(spark, tables_dir))


def gold_bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars from prints enriched with listing attributes."""
    return TR.gold_bars_from_trades(_dimension(spark, tables_dir), daily_bars(spark, tables_dir))


def inactive_but_traded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded tickers the listing lacks or marks inactive."""
    return TR.inactive_but_traded(_trades(spark, tables_dir), _dimension(spark, tables_dir))


# Requests ---------------------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_requests")


def validate_requests(spark: SparkSession, tables_dir: str, as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Every bar request with exactly one verdict."""
    return R.validate_requests(_requests(spark, tables_dir), as_of)


def suggest_tickers(spark: SparkSession, tables_dir: str, max_distance: int = 1) -> DataFrame:
    """The listed tickers most likely meant by requested names that aren't listed."""
    return SG.suggest_tickers(_requests(spark, tables_dir), _dimension(spark, tables_dir), max_distance)


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request has its three fields."""
    return R.check_required_fields(_requests(spark, tables_dir))


def check_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request's dates are written yyyy-MM-dd."""
    return R.check_date_format(_requests(spark, tables_dir))


def check_date_bounds(spark: SparkSession, tables_dir: str, as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Whether each request's dates lie in the allowed span."""
    return R.check_date_bounds(_requests(spark, tables_dir), as_of)


def check_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each request's start is not after its end."""
    return R.check_date_order(_requests(spark, tables_dir))


def parse_request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's dates parsed and clamped."""
    return R.parse_request_dates(_requests(spark, tables_dir))


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider URL of each valid request."""
    return R.request_urls(_requests(spark, tables_dir))


def layer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold keys of each request's ticker."""
    return R.layer_keys(_requests(spark, tables_dir))


def coalesce_duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests with identical text as one fetch."""
    return R.coalesce_duplicate_requests(_requests(spark, tables_dir))


def merged_fetch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the fewest date ranges covering its valid requests."""
    return R.merged_fetch_ranges(_requests(spark, tables_dir))


def answer_bar_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid requests answered from the silver bars."""
    return R.answer_bar_requests(_requests(spark, tables_dir), _silver(spark, tables_dir))


def answer_requests_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid requests answered from bars built from trade prints."""
    return R.answer_bar_requests(_requests(spark, tables_dir), daily_bars(spark, tables_dir))


def request_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid request: bars answered, listed or not, gold rows in range."""
    return R.request_fulfilment(_requests(spark, tables_dir), _silver(spark, tables_dir), _dimension(spark, tables_dir))


def requests_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests whose fetches all failed or never happened."""
    bar_catalog = P.catalog(P.decode_bars(read_table(spark, tables_dir, "bar_payloads")))
    return R.requests_to_refetch(_requests(spark, tables_dir), bar_catalog)


def request_fetch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request with fetches: delay to the first and first successful fetch."""
    return R.request_fetch_latency(_requests(spark, tables_dir),
                                   read_table(spark, tables_dir, "bar_payloads"))


def trace_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar request with the stage it has reached, from checks to its ETL run."""
    return TC.trace_requests(_requests(spark, tables_dir), read_table(spark, tables_dir, "bar_payloads"), _events(spark, tables_dir))


def ranges_left_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the date ranges that requests want and no successful fetch has covered."""
    return TC.ranges_left_to_fetch(_requests(spark, tables_dir), read_table(spark, tables_dir, "bar_payloads"))


# Landed payloads --------------------------------------------------------------------

def _payload_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "listing_payloads"), read_table(spark, tables_dir, "bar_payloads")


def classify_fetch_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status code and reason per landed fetch response."""
    return PR.classify_fetch_responses(*_payload_tables(spark, tables_dir))


def latest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze key, the payload a reload applies."""
    return PR.latest_payloads(*_payload_tables(spark, tables_dir))


def quarantine_corrupt_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP 200 payloads that cannot be decoded, with a reason."""
    return PR.quarantine_corrupt_payloads(*_payload_tables(spark, tables_dir))


# Events and runs --------------------------------------------------------------------

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bus_events")


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_run_polls")


def decode_event_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bus event's detail decoded into typed fields."""
    return E.decode_event_details(_events(spark, tables_dir))


def encode_fetch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch-done event every successfully landed payload announces."""
    listing, bars = _payload_tables(spark, tables_dir)
    return (E.encode_fetch_events(listing, settings.LISTING_FETCHED)
            .select(F.lit("listing").alias("kind"), "*")
            .unionByName(E.encode_fetch_events(bars, settings.BARS_FETCHED)
                         .select(F.lit("bars").alias("kind"), "*")))


def match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus events matching a rule on source and detail type together."""
    return E.match_events(_events(spark, tables_dir))


def terminal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job state changes reporting a finished run."""
    return E.terminal_events(_events(spark, tables_dir))


def route_by_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event routed by its detail key's suffix."""
    return E.route_by_suffix(_events(spark, tables_dir))


def dispatch_bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct fetch-done event with the job it launches."""
    return E.dispatch_bronze_events(_events(spark, tables_dir))


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the first terminal state within ten polls, else the last."""
    return RU.run_outcomes(_polls(spark, tables_dir)).drop("started_at")


def _tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.track_job_runs(_polls(spark, tables_dir), _events(spark, tables_dir))


def track_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run ledger with outcomes and input and output keys."""
    return _tracked(spark, tables_dir).drop("started_at")


def job_run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored run ledger after all runs were recorded twice, as a retry would."""
    target = jobs.Lake(work_folder(spark, "job_runs"))
    for _ in range(2):
        jobs.record_job_runs(_polls(spark, tables_dir), _events(spark, tables_dir), target)
    return spark.read.parquet(target.job_runs).select(*jobs.JOB_RUNS)


def encode_completion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One completion event per tracked run."""
    return RU.encode_completion_events(_tracked(spark, tables_dir))


def render_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification texts for every tracked run."""
    return RU.render_notifications(_tracked(spark, tables_dir))


def job_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and day, runs by outcome."""
    return RU.job_failure_rates(RU.run_outcomes(_polls(spark, tables_dir)))


def runs_to_relaunch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input keys whose latest run did not succeed."""
    return RU.runs_to_relaunch(_tracked(spark, tables_dir))


# Retention --------------------------------------------------------------------------

def list_bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files under the bronze root."""
    return RT.list_bronze_objects(read_table(spark, tables_dir, "bronze_objects"))


def purge_processed_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purge manifest (a dry run)."""
    return RT.purge_processed_bronze(read_table(spark, tables_dir, "bronze_objects"),
                                     _events(spark, tables_dir))


def unprocessed_bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload objects the purge must spare."""
    return RT.unprocessed_bronze_objects(read_table(spark, tables_dir, "bronze_objects"),
                                         _events(spark, tables_dir))
