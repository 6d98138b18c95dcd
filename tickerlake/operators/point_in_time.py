"""Bars with the listing as it was known on their day, for backtests that must not look ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.time import utc_date
from tickerlake.lineage import cut_lineage
from tickerlake.operators.series import MERGED_BAR_HISTORY_SQL
from tickerlake.sources import payloads as P


def pages_by_day(catalog: DataFrame) -> DataFrame:
    """The page of each key that was the latest usable one at the end of a day, with the days on which it was.

    known_until is the first day of the next page, NULL for the page still in use. Pages are reduced to one
    for each key and day before they are put in order, so the calendar bounds what a task holds of a key.
    """
    usable = catalog.where((F.col("state") == "ok") & (F.col("elements") > 0))
    last = (usable.groupBy("object_key", utc_date("fetched_at").alias("known_from"))
            .agg(F.max(F.struct("fetched_at", "payload_id"))["payload_id"].alias("payload_id")))
    following = F.lead("known_from").over(Window.partitionBy("object_key").orderBy("known_from"))
    return last.select("payload_id", "known_from", following.alias("known_until"))


def point_in_time_gold(series: DataFrame, listing_payloads: DataFrame) -> DataFrame:
    """Each bar of the series with the attributes its ticker was listed with at the end of its day.

    A ticker listed k times on that day gives k rows, one that wasn't listed gives none. Pages fetched later
    change nothing about earlier dates.

    Listings that were replaced meet only the bars of the months in which they held. Those still in use are at
    most one page for each key, and meet all bars of their ticker.
    """
    decoded = P.decode_listing(listing_payloads)
    listed = cut_lineage(
        decoded.where(F.col("state") == "ok").select("payload_id", F.col("fetched_at").alias("listed_at"), F.inline("results"))
        .join(pages_by_day(P.catalog(decoded)), "payload_id").where(F.col("ticker").isNotNull())
        .select(*schemas.GOLD_DIMENSION_COLUMNS, "listed_at", "known_from", "known_until"))
    bars = cut_lineage(series.select("ticker", "trade_date", *schemas.BAR_MEASURES))

    month = lambda day: F.trunc(day, "month")
    months = F.sequence(month("known_from"), month(F.date_sub("known_until", 1)), F.expr("INTERVAL 1 MONTH"))
    replaced = listed.where(F.col("known_until").isNotNull()).withColumn("month", F.explode(months))
    during = (F.col("trade_date") >= F.col("known_from")) & (F.col("trade_date") < F.col("known_until"))
    then = bars.withColumn("month", month("trade_date")).join(replaced, ["ticker", "month"]).where(during)
    since = bars.join(listed.where(F.col("known_until").isNull()), "ticker").where(F.col("trade_date") >= F.col("known_from"))
    columns = [*schemas.GOLD_DIMENSION_COLUMNS, "trade_date", *schemas.BAR_MEASURES, "listed_at"]
    return then.select(columns).union(since.select(columns))


# DuckDB statement of the same result over the raw payload tables, used as an independent check.

POINT_IN_TIME_GOLD_SQL = f"""
WITH bars AS (SELECT * FROM ({MERGED_BAR_HISTORY_SQL})),
known AS (
  SELECT trade_date, object_key, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
  FROM (SELECT DISTINCT trade_date FROM bars) JOIN ({P.DECODED_LISTING_SQL}) ON CAST(fetched_at AS DATE) <= trade_date
  WHERE state = 'ok' AND elements > 0 GROUP BY trade_date, object_key)
SELECT {', '.join('h.' + c for c in schemas.GOLD_DIMENSION_COLUMNS)}, b.trade_date,
       {', '.join('b.' + c for c in schemas.BAR_MEASURES)}, h.fetched_at AS listed_at
FROM bars b JOIN known k ON k.trade_date = b.trade_date
JOIN ({P.LISTING_HISTORY_SQL}) h ON h.payload_id = k.payload_id AND h.ticker = b.ticker
"""
