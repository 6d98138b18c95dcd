"""Every query with a SQL statement of its result agrees with DuckDB.

Runs at sf0.01 and over the odd tables (NULLs, repeated rows and keys).
"""

import pytest

from tests.compare import assert_same_rows, duck
from tickerlake.operators import bars as B
from tickerlake.operators import events as E
from tickerlake.operators import listing as L
from tickerlake.operators import periods as PD
from tickerlake.operators import point_in_time as PT
from tickerlake.operators import requests as R
from tickerlake.operators import retention as RT
from tickerlake.operators import runs as RU
from tickerlake.operators import series as SR
from tickerlake.operators import suggestions as SG
from tickerlake.operators import tracing as TC
from tickerlake.operators import trades as TR
from tickerlake.plans import queries as Q
from tickerlake.sources import payloads as P

CHECKED = [
    (Q.refresh_ticker_listing, L.REFRESH_TICKER_LISTING_SQL),
    (Q.listing_history, L.LISTING_HISTORY_SQL),
    (Q.active_stocks, L.ACTIVE_STOCKS_SQL),
    (Q.top_tickers, L.TOP_TICKERS_SQL),
    (Q.answer_listing_request, L.ANSWER_LISTING_REQUEST_SQL),
    (Q.duplicate_listed_tickers, L.DUPLICATE_LISTED_TICKERS_SQL),
    (Q.listing_changes, L.LISTING_CHANGES_SQL),
    (Q.load_bars_silver, B.LOAD_BARS_SILVER_SQL),
    (Q.bar_history, B.BAR_HISTORY_SQL),
    (Q.gold_bars, B.GOLD_BARS_SQL),
    (Q.distinct_tickers, B.DISTINCT_TICKERS_SQL),
    (Q.first_ticker, B.FIRST_TICKER_SQL),
    (Q.preview_bars, B.PREVIEW_BARS_SQL),
    (Q.bars_in_range, B.BARS_IN_RANGE_SQL),
    (Q.bar_coverage, B.BAR_COVERAGE_SQL),
    (Q.invalid_bars, B.INVALID_BARS_SQL),
    (Q.exchange_daily_volume, B.EXCHANGE_DAILY_VOLUME_SQL),
    (Q.unmatched_bar_tickers, B.UNMATCHED_BAR_TICKERS_SQL),
    (Q.ticker_load_ledger, B.TICKER_LOAD_LEDGER_SQL),
    (Q.clean_trades, TR.CLEAN_TRADES_SQL),
    (Q.daily_bars, TR.DAILY_BARS_SQL),
    (Q.late_trade_report, TR.LATE_TRADE_REPORT_SQL),
    (Q.reconcile_bars, TR.RECONCILE_BARS_SQL),
    (Q.gold_bars_from_trades, TR.GOLD_BARS_FROM_TRADES_SQL),
    (Q.inactive_but_traded, TR.INACTIVE_BUT_TRADED_SQL),
    (Q.validate_requests, R.VALIDATE_REQUESTS_SQL),
    (Q.check_required_fields, R.CHECK_REQUIRED_FIELDS_SQL),
    (Q.check_date_format, R.CHECK_DATE_FORMAT_SQL),
    (Q.check_date_bounds, R.CHECK_DATE_BOUNDS_SQL),
    (Q.check_date_order, R.CHECK_DATE_ORDER_SQL),
    (Q.parse_request_dates, R.PARSE_REQUEST_DATES_SQL),
    (Q.layer_keys, R.LAYER_KEYS_SQL),
    (Q.coalesce_duplicate_requests, R.COALESCE_DUPLICATE_REQUESTS_SQL),
    (Q.merged_fetch_ranges, R.MERGED_FETCH_RANGES_SQL),
    (Q.answer_bar_requests, R.ANSWER_BAR_REQUESTS_SQL),
    (Q.answer_requests_from_trades, R.ANSWER_REQUESTS_FROM_TRADES_SQL),
    (Q.request_fulfilment, R.REQUEST_FULFILMENT_SQL),
    (Q.requests_to_refetch, R.REQUESTS_TO_REFETCH_SQL),
    (Q.request_fetch_latency, R.REQUEST_FETCH_LATENCY_SQL),
    (Q.classify_fetch_responses, P.CLASSIFY_FETCH_RESPONSES_SQL),
    (Q.latest_payloads, P.LATEST_PAYLOADS_SQL),
    (Q.quarantine_corrupt_payloads, P.QUARANTINE_CORRUPT_PAYLOADS_SQL),
    (Q.decode_event_details, E.DECODE_EVENT_DETAILS_SQL),
    (Q.encode_fetch_events, E.ENCODE_FETCH_EVENTS_SQL),
    (Q.match_events, E.MATCH_EVENTS_SQL),
    (Q.terminal_events, E.TERMINAL_EVENTS_SQL),
    (Q.route_by_suffix, E.ROUTE_BY_SUFFIX_SQL),
    (Q.dispatch_bronze_events, E.DISPATCH_BRONZE_EVENTS_SQL),
    (Q.run_outcomes, RU.RUN_OUTCOMES_SQL),
    (Q.track_job_runs, RU.TRACK_JOB_RUNS_SQL),
    (Q.render_notifications, RU.RENDER_NOTIFICATIONS_SQL),
    (Q.job_failure_rates, RU.JOB_FAILURE_RATES_SQL),
    (Q.runs_to_relaunch, RU.RUNS_TO_RELAUNCH_SQL),
    (Q.ranges_left_to_fetch, TC.RANGES_LEFT_TO_FETCH_SQL),
    (Q.trace_requests, TC.TRACE_REQUESTS_SQL),
    (Q.ticker_attribute_periods, PD.TICKER_ATTRIBUTE_PERIODS_SQL),
    (Q.merged_bar_history, SR.MERGED_BAR_HISTORY_SQL),
    (Q.bar_restatements, SR.BAR_RESTATEMENTS_SQL),
    (Q.point_in_time_gold, PT.POINT_IN_TIME_GOLD_SQL),
    (Q.suggest_tickers, SG.SUGGEST_TICKERS_SQL),
    (Q.price_indicators, SR.PRICE_INDICATORS_SQL),
    (Q.ticker_performance, SR.TICKER_PERFORMANCE_SQL),
    (Q.list_bronze_objects, RT.LIST_BRONZE_OBJECTS_SQL),
    (Q.purge_processed_bronze, RT.PURGE_PROCESSED_BRONZE_SQL),
    (Q.unprocessed_bronze_objects, RT.UNPROCESSED_BRONZE_OBJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CHECKED, ids=[q.__name__ for q, _ in CHECKED])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)
