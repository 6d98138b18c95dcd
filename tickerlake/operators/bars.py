"""Silver daily bars from landed bar documents, gold bars, and bar reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas, settings
from tickerlake.functions.time import utc_date_from_epoch_millis
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.sources import payloads as P

# A provider bar's fields and the measures they are stored as.
BAR_FIELDS = dict(zip(("o", "h", "l", "c", "v", "vw", "n"), schemas.BAR_MEASURES))
SILVER_COLUMNS = [f.name for f in schemas.SILVER_BARS.fields]


def bar_rows(decoded: DataFrame, *keep: str) -> DataFrame:
    """One row per bar of each decoded document, renamed and dated.

    The document's ticker is carried onto every bar; a document without
    results gives no row.
    """
    bars = decoded.select(*keep, F.col("doc_ticker").alias("ticker"), F.inline("results"))
    return bars.select(
        *keep,
        "ticker",
        utc_date_from_epoch_millis("t").alias("trade_date"),
        *[F.col(field).alias(name) for field, name in BAR_FIELDS.items()],
    )


def chosen_documents(bar_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The winning usable non-empty document per object key.

    Returns (winners, decoded): winners is the narrow table of object_key,
    payload_id, fetched_at and doc_ticker; decoded holds the winners' decoded
    documents.
    """
    winners = P.latest_usable(P.catalog(P.decode_bars(bar_payloads)))
    decoded = P.decode_bars(P.winning_bodies(bar_payloads, winners)).where(F.col("state") == "ok")
    return winners, decoded


def load_bars_silver(bar_payloads: DataFrame) -> DataFrame:
    """Silver bars: every bar of the latest usable non-empty document per key."""
    _, decoded = chosen_documents(bar_payloads)
    return bar_rows(decoded)


def bar_history(bar_payloads: DataFrame) -> DataFrame:
    """Every bar of every usable document ever fetched, with its fetch."""
    decoded = P.decode_bars(bar_payloads).where(F.col("state") == "ok")
    return bar_rows(decoded, "payload_id", "request_id", "fetched_at")


def distinct_tickers(silver: DataFrame) -> DataFrame:
    """The tickers present in a load (NULL, if present, is one row)."""
    return silver.select("ticker").distinct()


def first_ticker(silver: DataFrame) -> DataFrame:
    """The smallest non-NULL ticker in binary order, as a one-row label."""
    return (silver.where(F.col("ticker").isNotNull())
            .agg(F.min("ticker").alias("ticker"))
            .where(F.col("ticker").isNotNull()))


def preview_bars(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first n bars under a total order of all columns, NULLs first."""
    return silver.orderBy(*[F.col(c).asc_nulls_first() for c in SILVER_COLUMNS]).limit(n)


def bars_in_range(silver: DataFrame, ticker: str, start: str, end: str) -> DataFrame:
    """One ticker's bars from start to end inclusive; NULL dates never match.

    On a silver table stored partitioned by ticker the equality prunes
    partitions, and the date range is pushed to the Parquet scan.
    """
    return silver.where((F.col("ticker") == F.lit(ticker))
                        & F.col("trade_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def _weekdays_before(day_number: Column) -> Column:
    """Weekdays in [1970-01-05, that day) for a day count from 1970-01-05 (a Monday)."""
    return F.floor(day_number / 7) * 5 + F.least(F.pmod(day_number, F.lit(7)), F.lit(5))


def weekdays_between(first: Column, last: Column) -> Column:
    """Number of Monday-to-Friday dates from first to last inclusive."""
    monday = F.to_date(F.lit("1970-01-05"))
    return (_weekdays_before(F.datediff(last, monday) + 1)
            - _weekdays_before(F.datediff(first, monday)))


def bar_coverage(silver: DataFrame) -> DataFrame:
    """Per ticker: bar rows, date span, distinct dates and weekdays lacking a bar."""
    is_weekday = ~F.dayofweek("trade_date").isin(1, 7)
    agg = (silver.where(F.col("ticker").isNotNull())
           .groupBy("ticker")
           .agg(F.count(F.lit(1)).alias("bar_rows"),
                F.min("trade_date").alias("first_date"),
                F.max("trade_date").alias("last_date"),
                F.count_distinct("trade_date").alias("distinct_dates"),
                F.count_distinct(F.when(is_weekday, F.col("trade_date"))).alias("weekday_dates")))
    missing = F.coalesce(
        weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("weekday_dates"),
        F.lit(0)).cast("bigint")
    return agg.select("ticker", "bar_rows", "first_date", "last_date", "distinct_dates",
                      missing.alias("missing_weekdays"))


def invalid_bars(silver: DataFrame) -> DataFrame:
    """Bars breaking a price or volume law, with the first law broken."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    vw, v, n = F.col("vwap"), F.col("volume"), F.col("trade_count")
    reason = (F.when(o.isNull() | h.isNull() | lo.isNull() | c.isNull(), F.lit("missing_price"))
              .when(h < lo, F.lit("high_below_low"))
              .when((o < lo) | (o > h), F.lit("open_outside"))
              .when((c < lo) | (c > h), F.lit("close_outside"))
              .when(vw.isNotNull() & ((vw < lo) | (vw > h)), F.lit("vwap_outside"))
              .when(v < 0, F.lit("negative_volume"))
              .when(n.isNotNull() & (n < 1), F.lit("no_trades")))
    return (silver.select("ticker", "trade_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def gold_bars(dimension: DataFrame, bars: DataFrame,
              max_broadcast_rows: int = settings.MAX_BROADCAST_ROWS) -> DataFrame:
    """Bars enriched with their ticker's listing attributes (inner join).

    Tickers match exactly; NULL tickers never match; a ticker listed k times
    gives k rows per bar. The dimension is broadcast when its size is proven
    small, so the bars are never shuffled for the join.
    """
    dim = dimension.select(*schemas.GOLD_DIMENSION_COLUMNS)
    joined = bars.join(broadcast_if_small(dim, max_broadcast_rows), "ticker", "inner")
    return joined.select(*schemas.GOLD_COLUMNS)


def exchange_daily_volume(gold: DataFrame) -> DataFrame:
    """Per primary exchange and date: distinct tickers, bar rows, total volume."""
    return (gold.where(F.col("trade_date").isNotNull())
            .groupBy("primary_exchange", "trade_date")
            .agg(F.count_distinct("ticker").alias("tickers"),
                 F.count(F.lit(1)).alias("bars"),
                 F.sum("volume").alias("volume")))


def unmatched_bar_tickers(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Loaded tickers with no listing row: their gold output is empty."""
    listed = dimension.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return (silver.where(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
            .join(listed, "ticker", "left_anti"))


def ticker_load_ledger(winners: DataFrame, silver: DataFrame, dimension: DataFrame, bars: Column | None = None) -> DataFrame:
    """Per loaded ticker: the document used, rows in silver and gold, listed or not.

    A bar has a gold row for each listing of its ticker, so gold rows are counted without joining them.
    ``silver`` has a row for each bar. It may have fewer, such as one for each document, if the
    aggregate ``bars`` gives the number of bars they stand for.
    """
    loaded = (winners.where(F.col("doc_ticker").isNotNull())
              .groupBy(F.col("doc_ticker").alias("ticker"))
              .agg(F.max(F.struct("fetched_at", "payload_id")).alias("w"))
              .select("ticker", F.col("w.payload_id").alias("payload_id")))
    silver_rows = silver.groupBy("ticker").agg((F.count(F.lit(1)) if bars is None else bars).alias("silver_rows"))
    listings = dimension.groupBy("ticker").agg(F.count(F.lit(1)).alias("listings"))
    rows, times = F.coalesce("silver_rows", F.lit(0)), F.coalesce("listings", F.lit(0))
    return (loaded.join(silver_rows, "ticker", "left").join(listings, "ticker", "left")
            .select("ticker", "payload_id", rows.alias("silver_rows"), (rows * times).alias("gold_rows"),
                    (times > 0).alias("listed")))


# DuckDB statements of the same results over the raw payload tables, used as
# independent checks of the operators above.

LOAD_BARS_SILVER_SQL = P.SILVER_BARS_SQL

BAR_HISTORY_SQL = P.BAR_HISTORY_SQL

GOLD_BARS_SQL = f"""
SELECT {', '.join('d.' + c for c in schemas.GOLD_DIMENSION_COLUMNS)}, b.trade_date,
       {', '.join('b.' + c for c in schemas.BAR_MEASURES)}
FROM ({P.SILVER_BARS_SQL}) b JOIN ({P.DIMENSION_SQL}) d ON d.ticker = b.ticker
"""

DISTINCT_TICKERS_SQL = f"SELECT DISTINCT ticker FROM ({P.SILVER_BARS_SQL})"

FIRST_TICKER_SQL = f"SELECT min(ticker) AS ticker FROM ({P.SILVER_BARS_SQL}) HAVING min(ticker) IS NOT NULL"

PREVIEW_BARS_SQL = (f"SELECT * FROM ({P.SILVER_BARS_SQL}) ORDER BY "
                    + ", ".join(f"{c} ASC NULLS FIRST" for c in SILVER_COLUMNS) + " LIMIT 5")

BARS_IN_RANGE_SQL = (f"SELECT * FROM ({P.SILVER_BARS_SQL}) WHERE ticker = 'QVRN' "
                     "AND trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'")

BAR_COVERAGE_SQL = f"""
WITH s AS (SELECT * FROM ({P.SILVER_BARS_SQL}) WHERE ticker IS NOT NULL),
a AS (SELECT ticker, count(*) AS bar_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
             count(DISTINCT trade_date) AS distinct_dates FROM s GROUP BY ticker),
w AS (SELECT a.ticker, count(d.day) AS weekdays
      FROM a LEFT JOIN LATERAL (SELECT unnest(generate_series(a.first_date, a.last_date, INTERVAL 1 DAY)) AS day) d
        ON isodow(d.day) <= 5
      WHERE a.first_date IS NOT NULL GROUP BY a.ticker),
h AS (SELECT ticker, count(DISTINCT trade_date) AS hit FROM s WHERE isodow(trade_date) <= 5 GROUP BY ticker)
SELECT a.*, CAST(coalesce(w.weekdays - coalesce(h.hit, 0), 0) AS BIGINT) AS missing_weekdays
FROM a LEFT JOIN w ON w.ticker = a.ticker LEFT JOIN h ON h.ticker = a.ticker
"""

INVALID_BARS_SQL = f"""
SELECT ticker, trade_date, reason FROM (
  SELECT ticker, trade_date, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
    WHEN high < low THEN 'high_below_low'
    WHEN open < low OR open > high THEN 'open_outside'
    WHEN close < low OR close > high THEN 'close_outside'
    WHEN vwap IS NOT NULL AND (vwap < low OR vwap > high) THEN 'vwap_outside'
    WHEN volume < 0 THEN 'negative_volume'
    WHEN trade_count IS NOT NULL AND trade_count < 1 THEN 'no_trades' END AS reason
  FROM ({P.SILVER_BARS_SQL})) WHERE reason IS NOT NULL
"""

EXCHANGE_DAILY_VOLUME_SQL = f"""
SELECT primary_exchange, trade_date, count(DISTINCT ticker) AS tickers, count(*) AS bars, sum(volume) AS volume
FROM ({GOLD_BARS_SQL}) WHERE trade_date IS NOT NULL GROUP BY 1, 2
"""

UNMATCHED_BAR_TICKERS_SQL = f"""
SELECT ticker, count(*) AS bars FROM ({P.SILVER_BARS_SQL}) s
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM ({P.DIMENSION_SQL}) WHERE ticker IS NOT NULL)
GROUP BY ticker
"""

_WINNING_DOCS_SQL = f"""
SELECT d.payload_id, d.fetched_at, json_extract_string(d.body, '$.ticker') AS ticker
FROM ({P.DECODED_BARS_SQL}) d WHERE d.payload_id IN (SELECT payload_id FROM ({P._WINNERS_BARS_SQL}))
"""

TICKER_LOAD_LEDGER_SQL = f"""
WITH loaded AS (SELECT ticker, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
                FROM ({_WINNING_DOCS_SQL}) WHERE ticker IS NOT NULL GROUP BY ticker),
s AS (SELECT ticker, count(*) AS n FROM ({P.SILVER_BARS_SQL}) GROUP BY ticker),
g AS (SELECT ticker, count(*) AS n FROM ({GOLD_BARS_SQL}) GROUP BY ticker)
SELECT l.ticker, l.payload_id, coalesce(s.n, 0) AS silver_rows, coalesce(g.n, 0) AS gold_rows,
       l.ticker IN (SELECT ticker FROM ({P.DIMENSION_SQL}) WHERE ticker IS NOT NULL) AS listed
FROM loaded l LEFT JOIN s ON s.ticker = l.ticker LEFT JOIN g ON g.ticker = l.ticker
"""
