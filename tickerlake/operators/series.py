"""Complete daily series, merged from every fetch, and figures over them.

A reload keeps only the dates of its own request. The merged series keeps every date that any
document had, with its newest value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.time import utc_date_from_epoch_millis
from tickerlake.operators.bars import BAR_FIELDS
from tickerlake.sources import payloads as P


def merged_bar_history(bar_payloads: DataFrame) -> DataFrame:
    """One row per ticker and date, with the bar of the latest document that has one.

    Of several bars for a date in one document, the last in its array counts. Measures stay
    together: a NULL isn't filled from elsewhere. Adds the document, the number of documents with the date, and
    in_silver: whether the latest reload kept it.

    Bars are first reduced to one per document and date, then to one per date, both
    before they are shuffled, so that a ticker fetched very often fills no task.
    """
    decoded = P.decode_bars(bar_payloads)
    in_use = P.latest_usable(P.catalog(decoded)).select("payload_id", F.lit(True).alias("in_silver"))
    documents = (decoded.where((F.col("state") == "ok") & F.col("doc_ticker").isNotNull())
                 .join(in_use, "payload_id", "left"))
    last = _bars_by_document(documents.withColumn("in_silver", F.coalesce("in_silver", F.lit(False))), "in_silver")
    return (last.groupBy("ticker", "trade_date")
            .agg(F.max(F.struct("fetched_at", "payload_id", "measures")).alias("newest"),
                 F.count(F.lit(1)).alias("documents"), F.max("in_silver").alias("in_silver"))
            .select("ticker", "trade_date", "newest.measures.*", "newest.payload_id", "newest.fetched_at", "documents", "in_silver"))


def _bars_by_document(documents: DataFrame, *keep: str) -> DataFrame:
    """The last bar for each date of each decoded document, its measures as one struct."""
    measures = [F.col(f"bar.{field}").alias(name) for field, name in BAR_FIELDS.items()]
    bars = (documents.select(F.col("doc_ticker").alias("ticker"), "payload_id", "fetched_at", *keep, F.posexplode("results").alias("position", "bar"))
            .withColumn("trade_date", utc_date_from_epoch_millis("bar.t")).where(F.col("trade_date").isNotNull()))
    return (bars.groupBy("ticker", "trade_date", "payload_id", "fetched_at", *keep)
            .agg(F.max(F.struct("position", F.struct(*measures).alias("measures")))["measures"].alias("measures")))


def bar_restatements(bar_payloads: DataFrame) -> DataFrame:
    """Bars whose values differ from those that the document before gave for the same ticker and date.

    Documents without the date are passed over. A measure that appears or vanishes counts as a difference.
    """
    documents = P.decode_bars(bar_payloads).where((F.col("state") == "ok") & F.col("doc_ticker").isNotNull())
    fetches = Window.partitionBy("ticker", "trade_date").orderBy("fetched_at", "payload_id")
    compared = _bars_by_document(documents).withColumn("previous", F.lag(F.struct("payload_id", "measures")).over(fetches))
    return (compared.where(F.col("previous").isNotNull() & ~F.col("measures").eqNullSafe(F.col("previous.measures")))
            .select("ticker", "trade_date", "payload_id", "fetched_at", F.col("previous.payload_id").alias("previous_payload_id"),
                    F.col("previous.measures.close").alias("previous_close"), "measures.close",
                    F.col("previous.measures.volume").alias("previous_volume"), "measures.volume"))


def price_indicators(series: DataFrame, window: int = 20) -> DataFrame:
    """Daily return and moving average of the closes of each ticker; bars without a close are skipped.

    The series has one row per ticker and date, so the calendar bounds what a task holds of one ticker.
    """
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    recent = by_date.rowsBetween(1 - window, 0)
    previous, close = F.lag("close").over(by_date), F.col("close")
    return (series.where(close.isNotNull())
            .select("ticker", "trade_date", "close", previous.alias("previous_close"),
                    F.when(F.count("close").over(recent) == window, F.avg("close").over(recent)).alias("average_close"))
            .select("ticker", "trade_date", "close", "previous_close",
                    F.when(F.col("previous_close") != 0, close / F.col("previous_close") - 1).alias("daily_return"), "average_close"))


def ticker_performance(series: DataFrame) -> DataFrame:
    """Per ticker: total return, volatility of daily returns and the deepest fall from a peak."""
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    daily = price_indicators(series).withColumn("peak", F.max("close").over(by_date))
    first, last = (f(F.struct("trade_date", "close")) for f in (F.min, F.max))
    fall = F.when(F.col("peak") > 0, F.col("close") / F.col("peak") - 1)
    return (daily.groupBy("ticker")
            .agg(first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("days"), F.min(fall).alias("max_drawdown"),
                 F.when(F.count("daily_return") > 1, F.stddev_samp("daily_return")).alias("volatility"))
            .select("ticker", F.col("first.trade_date").alias("first_date"), F.col("last.trade_date").alias("last_date"), "days",
                    F.when(F.col("first.close") != 0, F.col("last.close") / F.col("first.close") - 1).alias("total_return"),
                    "volatility", "max_drawdown"))


# DuckDB statements of the same results over the raw `bar_payloads` table, used as
# independent checks of the operators above.

MERGED_BAR_HISTORY_SQL = f"""
WITH docs AS (SELECT * FROM ({P.DECODED_BARS_SQL}) WHERE state = 'ok' AND elements > 0),
bars AS (
  SELECT payload_id, fetched_at, json_extract_string(body, '$.ticker') AS ticker, i,
         json_extract(body, '$.results[' || i || ']') AS e
  FROM (SELECT *, unnest(range(elements)) AS i FROM docs)),
dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(CAST(json_extract(e, '$.t') AS BIGINT) / 86400000) AS INT) AS trade_date FROM bars),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, payload_id DESC, i DESC) AS rk,
         count(DISTINCT payload_id) OVER (PARTITION BY ticker, trade_date) AS documents
  FROM dated WHERE ticker IS NOT NULL AND trade_date IS NOT NULL)
SELECT ticker, trade_date,
  {', '.join(f"CAST(json_extract(e, '$.{field}') AS {'BIGINT' if field == 'n' else 'DOUBLE'}) AS {name}" for field, name in BAR_FIELDS.items())},
  payload_id, fetched_at, documents,
  (ticker, trade_date) IN (SELECT (ticker, trade_date) FROM ({P.SILVER_BARS_SQL}) WHERE ticker IS NOT NULL AND trade_date IS NOT NULL) AS in_silver
FROM ranked WHERE rk = 1
"""

PRICE_INDICATORS_SQL = f"""
WITH s AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_close,
             avg(close) OVER w AS average, count(*) OVER w AS n
           FROM ({MERGED_BAR_HISTORY_SQL}) WHERE close IS NOT NULL
           WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, close, previous_close,
       CASE WHEN previous_close <> 0 THEN close / previous_close - 1 END AS daily_return,
       CASE WHEN n = 20 THEN average END AS average_close
FROM s
"""

TICKER_PERFORMANCE_SQL = f"""
WITH s AS (SELECT ticker, trade_date, close, daily_return, max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM ({PRICE_INDICATORS_SQL}))
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS days,
       CASE WHEN arg_min(close, trade_date) <> 0 THEN arg_max(close, trade_date) / arg_min(close, trade_date) - 1 END AS total_return,
       stddev_samp(daily_return) AS volatility, min(CASE WHEN peak > 0 THEN close / peak - 1 END) AS max_drawdown
FROM s GROUP BY ticker
"""

BAR_RESTATEMENTS_SQL = f"""
WITH bars AS (
  SELECT payload_id, fetched_at, json_extract_string(body, '$.ticker') AS ticker, i, json_extract(body, '$.results[' || i || ']') AS e
  FROM (SELECT *, unnest(range(elements)) AS i FROM ({P.DECODED_BARS_SQL}) WHERE state = 'ok' AND elements > 0)),
dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(CAST(json_extract(e, '$.t') AS BIGINT) / 86400000) AS INT) AS trade_date,
         {', '.join(f"CAST(json_extract(e, '$.{field}') AS DOUBLE) AS {name}" for field, name in BAR_FIELDS.items())} FROM bars),
last AS (
  SELECT * FROM dated WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, payload_id ORDER BY i DESC) = 1),
compared AS (
  SELECT *, lag(payload_id) OVER w AS previous_payload_id, {', '.join(f"lag({name}) OVER w AS previous_{name}" for name in BAR_FIELDS.values())}
  FROM last WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY fetched_at, payload_id))
SELECT ticker, trade_date, payload_id, fetched_at, previous_payload_id, previous_close, close, previous_volume, volume
FROM compared WHERE previous_payload_id IS NOT NULL
  AND ({' OR '.join(f"{name} IS DISTINCT FROM previous_{name}" for name in BAR_FIELDS.values())})
"""
