"""Column functions against plain-Python versions on generated inputs."""

import calendar
import datetime as dt
import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st

from tickerlake.functions.dates import parse_request_date
from tickerlake.functions.urls import percent_encode


def python_parse(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s, flags=re.ASCII):
        return None
    y, m, d = int(s[:4]), int(s[5:7]), int(s[8:10])
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= 31:
        return None
    return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))


date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
              st.integers(0, 9999), st.integers(0, 99), st.integers(0, 99)),
    st.text(alphabet="0123456789-/ \n１", max_size=12),
    st.none(),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=200))
def test_parse_request_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_request_date("s").alias("d")).collect()]
    assert got == [python_parse(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=200))
def test_percent_encode_matches_rfc3986(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.u for r in df.select(percent_encode("s").alias("u")).collect()]
    assert got == [urllib.parse.quote(v, safe="-._~") for v in values]


def test_flattened_rows_equal_sum_of_array_lengths(spark, data_root):
    from pyspark.sql import functions as F
    from tickerlake.operators import bars as B
    from tickerlake.operators import listing as L
    from tickerlake.sources import payloads as P
    for folder in ("sf0.01", "odd"):
        bars = spark.read.parquet(f"{data_root}/{folder}/bar_payloads.parquet")
        usable = P.decode_bars(bars).where(F.col("state") == "ok")
        assert B.bar_history(bars).count() == usable.agg(F.sum(F.size("results"))).first()[0]
        pages = spark.read.parquet(f"{data_root}/{folder}/listing_payloads.parquet")
        usable = P.decode_listing(pages).where(F.col("state") == "ok")
        assert L.listing_history(pages).count() == usable.agg(F.sum(F.size("results"))).first()[0]


def test_every_request_gets_exactly_one_verdict(spark, data_root):
    from tickerlake.operators import requests as R
    for folder in ("sf0.01", "odd"):
        requests = spark.read.parquet(f"{data_root}/{folder}/ticker_requests.parquet")
        verdicts = R.validate_requests(requests)
        assert verdicts.count() == requests.count() == verdicts.select("request_id").distinct().count()
        assert {r.verdict for r in verdicts.select("verdict").distinct().collect()} <= set(R.VERDICTS)
        assert verdicts.where("verdict IS NULL").count() == 0


def test_rerunning_a_load_changes_nothing(spark, data_root, scratch_dir):
    from tests.compare import normalized
    from tickerlake import schemas
    from tickerlake.plans import jobs
    odd = f"{data_root}/odd"
    target = jobs.Lake(scratch_dir)

    def load():
        jobs.refresh_ticker_listing(spark.read.parquet(f"{odd}/listing_payloads.parquet"), target)
        jobs.load_bars(spark.read.parquet(f"{odd}/bar_payloads.parquet"), target, "run1")
        return [normalized([tuple(r) for r in spark.read.schema(s).parquet(p).collect()])
                for s, p in ((schemas.GOLD, target.gold_bars), (schemas.SILVER_BARS, target.silver_bars))] + [
            normalized([tuple(r) for r in spark.read.parquet(p).collect()])
            for p in (target.dimension, target.quarantine, target.load_ledger)]

    assert load() == load()
