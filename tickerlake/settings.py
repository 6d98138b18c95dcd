"""Defaults shared by the jobs. Every value here is also a function parameter."""

# Request validation: dates must lie from MIN_DATE to the day before AS_OF.
DEFAULT_AS_OF = "2026-01-01"
MIN_DATE = "2023-01-01"

# A provider answers one bar request with at most this many daily bars.
MAX_BARS_PER_REQUEST = 5000
# A provider answers one listing request with at most this many tickers.
MAX_TICKERS_PER_LISTING = 1000

# The pages that one complete listing may have; a provider that never stops is an error.
MAX_LISTING_PAGES = 100_000

# A stream's batch takes waiting files up to so many bytes (always one file at least). Each batch
# has a fixed cost and reads the stored partitions it touches, so small batches are slow.
STREAM_BATCH_BYTES = 1 << 30

# Job-status polling: the launcher looks at most this many times.
MAX_POLLS = 10
# Job states that end a run.
TERMINAL_STATES = ("SUCCEEDED", "FAILED", "STOPPED")

# Event-bus names: fetch-done events, completion events and state changes.
LISTING_FETCHED = ("app.listing_fetcher", "ListingFetched")
BARS_FETCHED = ("app.bars_fetcher", "BarsFetched")
FETCH_DONE_RULES = (LISTING_FETCHED, BARS_FETCHED)
JOB_COMPLETION = ("app.job_trigger", "JobCompletion")
JOB_STATE_CHANGE = ("platform.jobs", "Job State Change")

# Object-key suffixes that route a landed payload to its ETL job.
LISTING_KEY_SUFFIX = "allTickersData.json"
BARS_KEY_SUFFIX = "userData.json"
LISTING_JOB = "listing_etl"
BARS_JOB = "bars_etl"

# Lake layout: keys named after a ticker T are prefix + T + suffix.
BRONZE_PREFIX = "bronzeLayer/"
BRONZE_SUFFIX = "userData.json"
SILVER_PREFIX = "silverLayer/"
SILVER_SUFFIX = "TickerTransform"
GOLD_PREFIX = "goldenLayer/"
GOLD_SUFFIX = "StockData"
LISTING_OUTPUT_KEY = "silverLayer/allTickersTransform/"

# Base URLs. Neither carries a credential; a transport adds it when fetching.
PROVIDER_BASE_URL = "https://provider.invalid"
LAKE_BASE_URL = "https://lake.invalid"

# Notification texts.
NOTIFICATION_SUBJECT = "ETL Job Notification"

# A dimension is broadcast to a join only when it has at most this many rows
# (about 150 MB of listing rows at a few hundred bytes each); beyond it the
# join shuffles both sides.
MAX_BROADCAST_ROWS = 500_000
