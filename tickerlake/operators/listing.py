"""The ticker dimension: built from landed listing pages, and reports over it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas, settings
from tickerlake.functions.time import utc_date
from tickerlake.operators.components import connected_components
from tickerlake.sources import payloads as P

DIMENSION_COLUMNS = list(schemas.LISTING_FIELDS)


def _elements(decoded: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each decoded page, with the twelve fields."""
    return decoded.select(*keep, F.inline("results"))


def refresh_ticker_listing(listing_payloads: DataFrame) -> DataFrame:
    """The ticker dimension: every element of the latest usable page per key.

    Pages that failed, are corrupt or have no element never replace an earlier
    page. Values are copied unchanged; a ticker listed twice gives two rows.
    """
    cat = P.catalog(P.decode_listing(listing_payloads))
    winners = P.latest_usable(cat)
    chosen = P.decode_listing(P.winning_bodies(listing_payloads, winners))
    return _elements(chosen.where(F.col("state") == "ok")).select(*DIMENSION_COLUMNS)


def listing_history(listing_payloads: DataFrame) -> DataFrame:
    """Every element of every usable page ever fetched, with its fetch."""
    decoded = P.decode_listing(listing_payloads).where(F.col("state") == "ok")
    return _elements(decoded, "payload_id", "object_key", "fetched_at")


def active_stocks(dimension: DataFrame, market: str = "stocks") -> DataFrame:
    """Active tickers of one market (exact, case-sensitive; NULLs never pass)."""
    return dimension.where(F.col("active") & (F.col("market") == F.lit(market)))


def top_tickers(dimension: DataFrame, n: int = settings.MAX_TICKERS_PER_LISTING) -> DataFrame:
    """The first n rows by ticker (binary order, NULLs last), ties by all columns.

    Spark compares strings by their UTF-8 bytes, which is binary order. The
    sort and limit plan as one TakeOrderedAndProject: each task keeps its own
    n best rows, so only n rows per task move.
    """
    rest = [F.col(c).asc_nulls_first() for c in DIMENSION_COLUMNS if c != "ticker"]
    return dimension.orderBy(F.col("ticker").asc_nulls_last(), *rest).limit(n)


def answer_listing_request(dimension: DataFrame,
                           n: int = settings.MAX_TICKERS_PER_LISTING) -> DataFrame:
    """What a listing request returns: active stocks, first n by ticker."""
    return top_tickers(active_stocks(dimension, "stocks"), n)


def duplicate_listed_tickers(dimension: DataFrame) -> DataFrame:
    """Tickers listed more than once; each multiplies its gold rows."""
    return (dimension.where(F.col("ticker").isNotNull())
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("name").alias("distinct_names"))
            .where(F.col("listings") >= 2))


def with_previous_page(pages: DataFrame) -> DataFrame:
    """Adds prev_id: the key's previous page by (fetched_at, payload_id).

    A key fetched very often is split by UTC day of fetched_at: the window
    runs per (key, day), and the first page of a day takes the last page of
    the key's previous day with fetches, found on a table of one row per
    (key, day). Days follow the time order, so the result is exact.
    """
    day = utc_date("fetched_at")
    pages = pages.withColumn("_day", day)
    in_day = Window.partitionBy("object_key", "_day").orderBy("fetched_at", "payload_id")
    pages = pages.withColumn("_prev_in_day", F.lag("payload_id").over(in_day))
    day_last = (pages.groupBy("object_key", "_day")
                .agg(F.max(F.struct("fetched_at", "payload_id"))["payload_id"].alias("_last")))
    by_day = Window.partitionBy("object_key").orderBy("_day")
    day_last = day_last.select("object_key", "_day", F.lag("_last").over(by_day).alias("_prev_day_last"))
    return (pages.join(day_last, ["object_key", "_day"])
            .withColumn("prev_id", F.coalesce("_prev_in_day", "_prev_day_last"))
            .drop("_day", "_prev_in_day", "_prev_day_last"))


def listing_changes(listing_payloads: DataFrame) -> DataFrame:
    """Tickers added, removed or changed between consecutive pages of a key.

    Pages are ordered per object key by (fetched_at, payload_id) on a narrow
    catalog (see with_previous_page); each ticker's set of distinct element
    rows per page is compared with the same ticker's set on the previous page
    by a full outer join.
    """
    decoded = P.decode_listing(listing_payloads)
    pages = (P.catalog(decoded)
             .where((F.col("state") == "ok") & (F.col("elements") > 0))
             .select("object_key", "payload_id", "fetched_at"))
    pages = with_previous_page(pages)
    element = F.struct(*[F.col(c) for c in DIMENSION_COLUMNS])
    sets = (_elements(decoded.where(F.col("state") == "ok"), "payload_id")
            .where(F.col("ticker").isNotNull())
            .groupBy("payload_id", "ticker")
            .agg(F.array_sort(F.collect_set(element)).alias("rows")))
    # Pair each later page with its previous one, then align tickers.
    pairs = pages.where(F.col("prev_id").isNotNull())
    later = sets.join(pairs.select("payload_id"), "payload_id", "left_semi")
    earlier = (sets.withColumnRenamed("payload_id", "prev_id")
               .withColumnRenamed("rows", "prev_rows")
               .join(pairs.select("prev_id", "payload_id"), "prev_id")
               .drop("prev_id"))
    aligned = later.join(earlier, ["payload_id", "ticker"], "full_outer")
    change = (F.when(F.col("prev_rows").isNull(), F.lit("added"))
              .when(F.col("rows").isNull(), F.lit("removed"))
              .when(~F.col("rows").eqNullSafe(F.col("prev_rows")), F.lit("changed")))
    return (aligned.withColumn("change", change)
            .where(F.col("change").isNotNull())
            .join(pairs.select("payload_id", "object_key", "fetched_at"), "payload_id")
            .select("object_key", "payload_id", "fetched_at", "ticker", "change"))


def issuer_groups(history: DataFrame) -> DataFrame:
    """Connected components of tickers linked by a shared cik or composite_figi.

    The graph is bipartite: tickers on one side, identifiers on the other.
    Tickers sort before identifiers, so that a component's smallest node is its
    smallest ticker in binary order, which names it. The number of rounds grows
    with the logarithm of the longest chain of shared identifiers.
    """
    tickers = history.where(F.col("ticker").isNotNull())
    links = tickers.select(
        F.concat(F.lit("0"), "ticker").alias("node"),
        F.explode(F.array(
            F.when(F.col("cik").isNotNull() & (F.col("cik") != ""), F.concat(F.lit("1c:"), "cik")),
            F.when(F.col("composite_figi").isNotNull() & (F.col("composite_figi") != ""),
                   F.concat(F.lit("1f:"), "composite_figi")),
        )).alias("ident"),
    ).where(F.col("ident").isNotNull())
    linked = (connected_components(links).where(F.col("node").startswith("0"))
              .select(F.substring("node", 2, 1 << 30).alias("ticker"), F.substring("component", 2, 1 << 30).alias("label")))
    labels = (tickers.select("ticker").distinct().join(linked, "ticker", "left")
              .withColumn("label", F.coalesce("label", "ticker")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("ticker", F.col("label").alias("group_id"), "group_size"))


# DuckDB statements of the same results over the raw `listing_payloads`
# table, used as independent checks of the operators above.

REFRESH_TICKER_LISTING_SQL = P.DIMENSION_SQL

LISTING_HISTORY_SQL = P.LISTING_HISTORY_SQL

ACTIVE_STOCKS_SQL = f"SELECT * FROM ({P.DIMENSION_SQL}) WHERE active AND market = 'stocks'"

_TOP_ORDER_SQL = ("ticker ASC NULLS LAST, "
                  + ", ".join(f"{c} ASC NULLS FIRST" for c in DIMENSION_COLUMNS if c != "ticker"))

TOP_TICKERS_SQL = f"SELECT * FROM ({P.DIMENSION_SQL}) ORDER BY {_TOP_ORDER_SQL} LIMIT 1000"

ANSWER_LISTING_REQUEST_SQL = f"SELECT * FROM ({ACTIVE_STOCKS_SQL}) ORDER BY {_TOP_ORDER_SQL} LIMIT 1000"

DUPLICATE_LISTED_TICKERS_SQL = f"""
SELECT ticker, count(*) AS listings, count(DISTINCT name) AS distinct_names
FROM ({P.DIMENSION_SQL}) WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) >= 2
"""

LISTING_CHANGES_SQL = f"""
WITH pages AS (
  SELECT object_key, payload_id, fetched_at,
         lag(payload_id) OVER (PARTITION BY object_key ORDER BY fetched_at, payload_id) AS prev_id
  FROM ({P.DECODED_LISTING_SQL}) WHERE state = 'ok' AND elements > 0),
sets AS (
  SELECT payload_id, ticker,
         list_sort(list_distinct(list(({', '.join(DIMENSION_COLUMNS)})))) AS rows_
  FROM ({P.LISTING_HISTORY_SQL}) WHERE ticker IS NOT NULL GROUP BY payload_id, ticker),
later AS (SELECT s.* FROM sets s JOIN pages p ON p.payload_id = s.payload_id WHERE p.prev_id IS NOT NULL),
earlier AS (SELECT p.payload_id, s.ticker, s.rows_ FROM sets s JOIN pages p ON p.prev_id = s.payload_id),
aligned AS (
  SELECT coalesce(l.payload_id, e.payload_id) AS payload_id, coalesce(l.ticker, e.ticker) AS ticker,
         CASE WHEN e.rows_ IS NULL THEN 'added' WHEN l.rows_ IS NULL THEN 'removed'
              WHEN l.rows_ IS DISTINCT FROM e.rows_ THEN 'changed' END AS change
  FROM later l FULL OUTER JOIN earlier e ON l.payload_id = e.payload_id AND l.ticker = e.ticker)
SELECT p.object_key, a.payload_id, p.fetched_at, a.ticker, a.change
FROM aligned a JOIN pages p ON p.payload_id = a.payload_id WHERE a.change IS NOT NULL
"""
