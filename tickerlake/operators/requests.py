"""Bar requests: validation, derived keys and URLs, and answering them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.functions.dates import is_ymd_text, parse_request_date, ymd_fields_valid
from tickerlake.functions.time import seconds_between
from tickerlake.functions.urls import percent_encode
from tickerlake.operators.bars import GOLD_BARS_SQL
from tickerlake.operators.trades import DAILY_BARS_SQL
from tickerlake.sources import payloads as P

VERDICTS = ("bad_format", "bad_date", "start_out_of_range", "end_out_of_range",
            "start_after_end", "missing_parameter", "ok")


def _bounds(as_of: str, min_date: str) -> tuple[Column, Column]:
    return F.to_date(F.lit(min_date)), F.date_sub(F.to_date(F.lit(as_of)), 1)


def has_required(requests: DataFrame) -> Column:
    """All three fields present and non-empty; white space counts as present."""
    return F.coalesce(
        (F.col("startDate") != "") & (F.col("endDate") != "") & (F.col("tickerName") != ""),
        F.lit(False))


def verdict(as_of: str = settings.DEFAULT_AS_OF, min_date: str = settings.MIN_DATE) -> Column:
    """The first failed check, in order, or ok."""
    lo, hi = _bounds(as_of, min_date)
    s, e = F.col("startDate"), F.col("endDate")
    sd, ed = parse_request_date(s), parse_request_date(e)
    ticker = F.col("tickerName")
    return (F.when(~(is_ymd_text(s) & is_ymd_text(e)), F.lit("bad_format"))
            .when(~(ymd_fields_valid(s) & ymd_fields_valid(e)), F.lit("bad_date"))
            .when(~sd.between(lo, hi), F.lit("start_out_of_range"))
            .when(~ed.between(lo, hi), F.lit("end_out_of_range"))
            .when(sd > ed, F.lit("start_after_end"))
            .when(ticker.isNull() | (ticker == ""), F.lit("missing_parameter"))
            .otherwise(F.lit("ok")))


def validate_requests(requests: DataFrame, as_of: str = settings.DEFAULT_AS_OF,
                      min_date: str = settings.MIN_DATE) -> DataFrame:
    """Every request with one verdict and its parsed dates (NULL when unparsed)."""
    v = verdict(as_of, min_date)
    parsed = ~v.isin("bad_format", "bad_date")
    return requests.select(
        "request_id",
        v.alias("verdict"),
        F.when(parsed, parse_request_date("startDate")).alias("start_date"),
        F.when(parsed, parse_request_date("endDate")).alias("end_date"))


def valid_requests(requests: DataFrame, as_of: str = settings.DEFAULT_AS_OF,
                   min_date: str = settings.MIN_DATE) -> DataFrame:
    """Requests whose verdict is ok, with all their columns and parsed dates."""
    return (requests
            .withColumn("verdict", verdict(as_of, min_date))
            .where(F.col("verdict") == "ok")
            .withColumn("start_date", parse_request_date("startDate"))
            .withColumn("end_date", parse_request_date("endDate"))
            .drop("verdict"))


def check_required_fields(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", has_required(requests).alias("has_required"))


def check_date_format(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", (is_ymd_text("startDate") & is_ymd_text("endDate")).alias("format_ok"))


def check_date_bounds(requests: DataFrame, as_of: str = settings.DEFAULT_AS_OF,
                      min_date: str = settings.MIN_DATE) -> DataFrame:
    lo, hi = _bounds(as_of, min_date)
    return requests.select(
        "request_id",
        parse_request_date("startDate").between(lo, hi).alias("start_in_range"),
        parse_request_date("endDate").between(lo, hi).alias("end_in_range"))


def check_date_order(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        (parse_request_date("startDate") <= parse_request_date("endDate")).alias("order_ok"))


def parse_request_dates(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        parse_request_date("startDate").alias("start_date"),
        parse_request_date("endDate").alias("end_date"))


def request_urls(requests: DataFrame, base_url: str = settings.PROVIDER_BASE_URL,
                 as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """The provider URL of each valid request; no credential is ever a column."""
    ok = valid_requests(requests, as_of)
    url = F.concat(
        F.lit(base_url.rstrip("/") + "/v2/aggs/ticker/"), percent_encode("tickerName"),
        F.lit("/range/1/day/"), F.date_format("start_date", "yyyy-MM-dd"),
        F.lit("/"), F.date_format("end_date", "yyyy-MM-dd"),
        F.lit(f"?adjusted=true&sort=asc&limit={settings.MAX_BARS_PER_REQUEST}"))
    return ok.select("request_id", url.alias("url"))


def listing_url(base_url: str = settings.PROVIDER_BASE_URL, page_size: int = settings.MAX_TICKERS_PER_LISTING) -> str:
    """The URL of the first page of all active stocks; later pages are linked from it."""
    return f"{base_url.rstrip('/')}/v3/reference/tickers?market=stocks&active=true&limit={page_size}&sort=ticker"


def fetches(requests: DataFrame, run: int, base_url: str = settings.PROVIDER_BASE_URL,
            as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """What to fetch for each valid request: payload_id, request_id, object_key and url.

    The payload's id mixes the request's with the run's number: it is unique in a run, the
    same when the run is repeated, and another in each run.
    """
    keys = layer_keys(requests).select("request_id", F.col("bronze_key").alias("object_key"))
    return (request_urls(requests, base_url, as_of).join(keys, "request_id")
            .select(F.col("request_id").bitwiseXOR(F.xxhash64(F.lit(run))).alias("payload_id"), "request_id", "object_key", "url"))


def layer_keys(requests: DataFrame,
               bronze: tuple[str, str] = (settings.BRONZE_PREFIX, settings.BRONZE_SUFFIX),
               silver: tuple[str, str] = (settings.SILVER_PREFIX, settings.SILVER_SUFFIX),
               gold: tuple[str, str] = (settings.GOLD_PREFIX, settings.GOLD_SUFFIX)) -> DataFrame:
    """Bronze, silver and gold keys named after each request's ticker, as typed."""
    t = F.col("tickerName")

    def key(pair: tuple[str, str]) -> Column:
        return F.concat(F.lit(pair[0]), t, F.lit(pair[1]))

    return (requests.where(t.isNotNull() & (t != ""))
            .select("request_id", key(bronze).alias("bronze_key"),
                    key(silver).alias("silver_key"), key(gold).alias("gold_key")))


def coalesce_duplicate_requests(requests: DataFrame,
                                as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Valid requests with identical text collapse into one fetch."""
    return (valid_requests(requests, as_of)
            .groupBy("startDate", "endDate", "tickerName")
            .agg(F.min_by("request_id", F.struct("submitted_at", "request_id")).alias("first_request_id"),
                 F.count(F.lit(1)).alias("requests"),
                 F.max("submitted_at").alias("last_submitted_at")))


def merged_fetch_ranges(requests: DataFrame, as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per ticker, the fewest date ranges covering all valid requests.

    Requests are first reduced to one row per (ticker, start date) with the
    widest end and a count: that bounds every ticker's rows by the number of
    calendar days, however many requests it gets. Ranges that overlap or touch
    then merge through a running maximum of the end date.
    """
    starts = (valid_requests(requests, as_of)
              .groupBy("tickerName", "start_date")
              .agg(F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("tickerName").orderBy("start_date")
    reach = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start_date") > F.date_add(reach, 1)), 1).otherwise(0)
    grouped = (starts.withColumn("opens", opens)
               .withColumn("range_no", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (grouped.groupBy("tickerName", "range_no")
            .agg(F.min("start_date").alias("range_start"),
                 F.max("end_date").alias("range_end"),
                 F.sum("n").alias("requests"))
            .select("tickerName", "range_start", "range_end", "requests"))


def requests_by_month(requests: DataFrame) -> DataFrame:
    """Each request once per calendar month its date range touches.

    A range join on (ticker, month) turns `bar date between start and end`
    into an equi-join whose keys spread a busy ticker over its months.
    """
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"),
                        F.expr("INTERVAL 1 MONTH"))
    return requests.withColumn("month", F.explode(months))


def bars_for_requests(requests: DataFrame, bars: DataFrame, bars_ticker: str = "ticker") -> DataFrame:
    """Pairs of a request and a bar of its ticker inside its date range."""
    left = requests_by_month(requests.select("request_id", "tickerName", "start_date", "end_date"))
    right = (bars.where(F.col("trade_date").isNotNull())
             .withColumn("_month", F.trunc("trade_date", "month")))
    joined = left.join(right, (F.col("tickerName") == F.col(bars_ticker))
                       & (F.col("month") == F.col("_month")))
    return (joined.where(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
            .drop("month", "_month"))


def answer_bar_requests(requests: DataFrame, bars: DataFrame,
                        as_of: str = settings.DEFAULT_AS_OF,
                        limit: int = settings.MAX_BARS_PER_REQUEST) -> DataFrame:
    """All valid requests answered at once: each one's earliest bars in range."""
    pairs = bars_for_requests(valid_requests(requests, as_of), bars)
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("trade_date"))
    cols = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "vwap", "trade_count"]
    return (pairs.withColumn("_rank", rank).where(F.col("_rank") <= limit)
            .select("request_id", *cols))


def request_fulfilment(requests: DataFrame, bars: DataFrame, dimension: DataFrame,
                       as_of: str = settings.DEFAULT_AS_OF, limit: int = settings.MAX_BARS_PER_REQUEST) -> DataFrame:
    """Per valid request: bars answered, whether listed, and gold rows in range.

    One range join counts the silver bars in each request's range. An answer holds at most ``limit``
    of them, and each has a gold row for every listing of its ticker.
    """
    ok = valid_requests(requests, as_of).select("request_id", "tickerName", "start_date", "end_date")
    in_range = (bars_for_requests(ok, bars.select("ticker", "trade_date"))
                .groupBy("request_id").agg(F.count(F.lit(1)).alias("bars")))
    listings = dimension.groupBy(F.col("ticker").alias("tickerName")).agg(F.count(F.lit(1)).alias("listings"))
    found, times = F.coalesce("bars", F.lit(0)), F.coalesce("listings", F.lit(0))
    return (ok.join(in_range, "request_id", "left").join(listings, "tickerName", "left")
            .select("request_id", "tickerName", "start_date", "end_date",
                    F.least(found, F.lit(limit)).cast("long").alias("bars_returned"),
                    (times > 0).alias("listed"), (found * times).alias("gold_bars")))


def requests_to_refetch(requests: DataFrame, bar_catalog: DataFrame,
                        as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Valid requests none of whose fetches returned a usable document."""
    per_request = (bar_catalog.where(F.col("request_id").isNotNull())
                   .groupBy("request_id")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.max(F.col("state") == "ok").alias("served")))
    return (valid_requests(requests, as_of).select("request_id", "tickerName")
            .join(per_request, "request_id", "left")
            .where(~F.coalesce(F.col("served"), F.lit(False)))
            .select("request_id", "tickerName",
                    F.coalesce("attempts", F.lit(0)).alias("attempts")))


def request_fetch_latency(requests: DataFrame, bar_payloads: DataFrame) -> DataFrame:
    """Per request with fetches: how many, and the delay to the first and first OK."""
    per_request = (bar_payloads.where(F.col("request_id").isNotNull())
                   .groupBy("request_id")
                   .agg(F.count(F.lit(1)).alias("fetches"),
                        F.min("fetched_at").alias("first_at"),
                        F.min(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("first_ok_at")))
    return (requests.select("request_id", "submitted_at")
            .join(per_request, "request_id")
            .select("request_id", "fetches",
                    seconds_between("first_at", "submitted_at").alias("first_fetch_seconds"),
                    seconds_between("first_ok_at", "submitted_at").alias("first_ok_seconds")))


# DuckDB statements of the same results over the raw `ticker_requests` table
# (as_of 2026-01-01), used as independent checks of the operators above.

_YMD = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
_FIELDS = ("(TRY_CAST(substr({0}, 1, 4) AS INT) >= 1 AND TRY_CAST(substr({0}, 6, 2) AS INT) BETWEEN 1 AND 12"
           " AND TRY_CAST(substr({0}, 9, 2) AS INT) BETWEEN 1 AND 31)")
_PARSED = ("CASE WHEN coalesce({ymd}, false) AND {fields} THEN least("
           "make_date(CAST(substr({c}, 1, 4) AS INT), CAST(substr({c}, 6, 2) AS INT), 1)"
           " + (CAST(substr({c}, 9, 2) AS INT) - 1),"
           " last_day(make_date(CAST(substr({c}, 1, 4) AS INT), CAST(substr({c}, 6, 2) AS INT), 1))) END")


def _parsed_sql(c: str) -> str:
    return _PARSED.format(c=c, ymd=_YMD.format(c), fields=_FIELDS.format(c))


PARSED_REQUESTS_SQL = f"""
SELECT *, CAST({_parsed_sql('startDate')} AS DATE) AS start_date,
          CAST({_parsed_sql('endDate')} AS DATE) AS end_date,
          coalesce({_YMD.format('startDate')} AND {_YMD.format('endDate')}, false) AS format_ok,
          ({_FIELDS.format('startDate')} AND {_FIELDS.format('endDate')}) AS fields_ok
FROM ticker_requests
"""

VERDICTS_SQL = f"""
SELECT *, CASE
  WHEN NOT format_ok THEN 'bad_format'
  WHEN NOT fields_ok THEN 'bad_date'
  WHEN NOT (start_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31') THEN 'start_out_of_range'
  WHEN NOT (end_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31') THEN 'end_out_of_range'
  WHEN start_date > end_date THEN 'start_after_end'
  WHEN tickerName IS NULL OR tickerName = '' THEN 'missing_parameter'
  ELSE 'ok' END AS verdict
FROM ({PARSED_REQUESTS_SQL})
"""

VALID_REQUESTS_SQL = f"SELECT * FROM ({VERDICTS_SQL}) WHERE verdict = 'ok'"

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, verdict,
       CASE WHEN verdict NOT IN ('bad_format', 'bad_date') THEN start_date END AS start_date,
       CASE WHEN verdict NOT IN ('bad_format', 'bad_date') THEN end_date END AS end_date
FROM ({VERDICTS_SQL})
"""

CHECK_REQUIRED_FIELDS_SQL = """
SELECT request_id, coalesce(startDate <> '' AND endDate <> '' AND tickerName <> '', false) AS has_required
FROM ticker_requests
"""

CHECK_DATE_FORMAT_SQL = f"SELECT request_id, format_ok FROM ({PARSED_REQUESTS_SQL})"

CHECK_DATE_BOUNDS_SQL = f"""
SELECT request_id, start_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AS start_in_range,
       end_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AS end_in_range
FROM ({PARSED_REQUESTS_SQL})
"""

CHECK_DATE_ORDER_SQL = f"SELECT request_id, start_date <= end_date AS order_ok FROM ({PARSED_REQUESTS_SQL})"

PARSE_REQUEST_DATES_SQL = f"SELECT request_id, start_date, end_date FROM ({PARSED_REQUESTS_SQL})"

LAYER_KEYS_SQL = """
SELECT request_id, 'bronzeLayer/' || tickerName || 'userData.json' AS bronze_key,
       'silverLayer/' || tickerName || 'TickerTransform' AS silver_key,
       'goldenLayer/' || tickerName || 'StockData' AS gold_key
FROM ticker_requests WHERE tickerName IS NOT NULL AND tickerName <> ''
"""

COALESCE_DUPLICATE_REQUESTS_SQL = f"""
SELECT startDate, endDate, tickerName, arg_min(request_id, (submitted_at, request_id)) AS first_request_id,
       count(*) AS requests, max(submitted_at) AS last_submitted_at
FROM ({VALID_REQUESTS_SQL}) GROUP BY 1, 2, 3
"""

MERGED_FETCH_RANGES_SQL = f"""
WITH r AS (SELECT tickerName, start_date, end_date FROM ({VALID_REQUESTS_SQL})),
o AS (SELECT *, max(end_date) OVER (PARTITION BY tickerName ORDER BY start_date, end_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY tickerName ORDER BY start_date, end_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS range_no FROM o)
SELECT tickerName, min(start_date) AS range_start, max(end_date) AS range_end, count(*) AS requests
FROM g GROUP BY tickerName, range_no
"""

ANSWER_REQUESTS_SQL_TEMPLATE = f"""
WITH b AS ({{bars}}),
p AS (SELECT r.request_id, b.* FROM ({VALID_REQUESTS_SQL}) r
      JOIN b ON b.ticker = r.tickerName AND b.trade_date BETWEEN r.start_date AND r.end_date),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY trade_date) AS rk FROM p)
SELECT request_id, ticker, trade_date, open, high, low, close, volume, vwap, trade_count
FROM k WHERE rk <= 5000
"""

REQUEST_FETCH_LATENCY_SQL = """
SELECT r.request_id, count(*) AS fetches,
       (epoch_us(min(p.fetched_at)) - epoch_us(any_value(r.submitted_at))) / 1e6 AS first_fetch_seconds,
       (epoch_us(min(p.fetched_at) FILTER (WHERE p.http_status = 200)) - epoch_us(any_value(r.submitted_at))) / 1e6
         AS first_ok_seconds
FROM ticker_requests r JOIN bar_payloads p ON p.request_id = r.request_id
GROUP BY r.request_id
"""

ANSWER_BAR_REQUESTS_SQL = ANSWER_REQUESTS_SQL_TEMPLATE.replace("{bars}", P.SILVER_BARS_SQL)
ANSWER_REQUESTS_FROM_TRADES_SQL = ANSWER_REQUESTS_SQL_TEMPLATE.replace("{bars}", DAILY_BARS_SQL)

REQUEST_FULFILMENT_SQL = f"""
WITH ok AS ({VALID_REQUESTS_SQL}),
ans AS (SELECT request_id, count(*) AS n FROM ({ANSWER_BAR_REQUESTS_SQL}) GROUP BY request_id),
g AS (SELECT r.request_id, count(*) AS n FROM ok r JOIN ({GOLD_BARS_SQL}) b
        ON b.ticker = r.tickerName AND b.trade_date BETWEEN r.start_date AND r.end_date GROUP BY r.request_id)
SELECT ok.request_id, ok.tickerName, ok.start_date, ok.end_date, coalesce(ans.n, 0) AS bars_returned,
       ok.tickerName IN (SELECT ticker FROM ({P.DIMENSION_SQL}) WHERE ticker IS NOT NULL) AS listed,
       coalesce(g.n, 0) AS gold_bars
FROM ok LEFT JOIN ans ON ans.request_id = ok.request_id LEFT JOIN g ON g.request_id = ok.request_id
"""

REQUESTS_TO_REFETCH_SQL = f"""
WITH per AS (SELECT request_id, count(*) AS attempts, bool_or(state = 'ok') AS served
             FROM ({P.DECODED_BARS_SQL}) WHERE request_id IS NOT NULL GROUP BY request_id)
SELECT ok.request_id, ok.tickerName, coalesce(per.attempts, 0) AS attempts
FROM ({VALID_REQUESTS_SQL}) ok LEFT JOIN per ON per.request_id = ok.request_id
WHERE NOT coalesce(per.served, false)
"""
