"""Request validation, date parsing, URLs and range merging on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import requests as R

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), s, e, t) for i, (s, e, t) in enumerate(rows)],
        schemas.TICKER_REQUESTS)


def test_verdicts_in_order(spark):
    rows = [
        ("2023-01-01", "2024-12-31", "AAA", "ok"),
        ("2023-02-30", "2023-02-28", "AAA", "ok"),
        ("2023-1-5", "2023-02-01", "AAA", "bad_format"),
        (None, "2023-02-01", "AAA", "bad_format"),
        ("2023-02-01\n", "2023-02-01", "AAA", "bad_format"),
        ("２０２３-02-01", "2023-02-01", "AAA", "bad_format"),
        ("2023/02/01", "2023-02-01", "AAA", "bad_format"),
        ("2023-13-01", "2023-02-01", "AAA", "bad_date"),
        ("2023-01-32", "2023-02-01", "AAA", "bad_date"),
        ("0000-01-01", "2023-02-01", "AAA", "bad_date"),
        ("2022-12-31", "2025-01-01", "AAA", "start_out_of_range"),
        ("2024-01-01", "2025-01-01", "AAA", "end_out_of_range"),
        ("2024-03-02", "2024-03-01", None, "start_after_end"),
        ("2024-03-01", "2024-03-01", None, "missing_parameter"),
        ("2024-03-01", "2024-03-01", "", "missing_parameter"),
        ("2024-03-01", "2024-03-01", " ", "ok"),
    ]
    df = _requests(spark, [r[:3] for r in rows])
    got = {r.request_id: r for r in R.validate_requests(df, as_of="2025-01-01").collect()}
    assert [got[i].verdict for i in range(len(rows))] == [r[3] for r in rows]
    assert got[1].start_date == dt.date(2023, 2, 28)
    # Dates are NULL whenever either date fails to parse.
    assert got[2].end_date is None and got[7].end_date is None


def test_clamping_to_month_end(spark):
    df = _requests(spark, [("2024-02-30", "2023-02-29", "A"), ("2023-04-31", "2023-12-31", "A")])
    got = sorted(R.parse_request_dates(df).collect())
    assert (got[0].start_date, got[0].end_date) == (dt.date(2024, 2, 29), dt.date(2023, 2, 28))
    assert (got[1].start_date, got[1].end_date) == (dt.date(2023, 4, 30), dt.date(2023, 12, 31))


def test_parsing_ignores_session_time_zone(spark):
    df = _requests(spark, [("2024-03-10", "2024-11-03", "A")])
    before = R.parse_request_dates(df).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert R.parse_request_dates(df).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_request_urls_percent_encode_ticker(spark):
    df = _requests(spark, [("2024-01-02", "2024-02-30", "X:ABC USD~é*+")])
    url = R.request_urls(df, base_url="https://provider.invalid").first().url
    assert url == ("https://provider.invalid/v2/aggs/ticker/X%3AABC%20USD~%C3%A9%2A%2B"
                   "/range/1/day/2024-01-02/2024-02-29?adjusted=true&sort=asc&limit=5000")


def test_merged_ranges_touching_and_nested(spark):
    rows = [("2024-01-01", "2024-01-10", "A"), ("2024-01-11", "2024-01-20", "A"),  # touch
            ("2024-01-05", "2024-01-06", "A"),                                     # nested
            ("2024-01-22", "2024-01-25", "A"),                                     # gap of one day
            ("2024-01-01", "2024-01-01", "a")]                                     # other ticker
    got = sorted((r.tickerName, r.range_start, r.range_end, r.requests)
                 for r in R.merged_fetch_ranges(_requests(spark, rows)).collect())
    assert got == [("A", dt.date(2024, 1, 1), dt.date(2024, 1, 20), 3),
                   ("A", dt.date(2024, 1, 22), dt.date(2024, 1, 25), 1),
                   ("a", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1)]


def test_answers_keep_earliest_bars_up_to_limit(spark):
    reqs = _requests(spark, [("2024-01-01", "2024-01-31", "A")])
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1) for d in range(1, 32)]
        + [("A", dt.date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1),
           ("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1)],
        schemas.SILVER_BARS)
    got = R.answer_bar_requests(reqs, bars, limit=7)
    assert [r.trade_date.day for r in got.orderBy("trade_date").collect()] == list(range(1, 8))
    assert R.answer_bar_requests(reqs, bars).count() == 31
    assert got.where(F.col("trade_date").isNull()).count() == 0
