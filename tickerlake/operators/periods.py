"""From when to when each ticker was listed with which attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.time import utc_date
from tickerlake.sources import payloads as P

#: What makes two listings of a ticker differ; the time of the last update alone doesn't.
ATTRIBUTES = tuple(f for f in schemas.LISTING_FIELDS if f != "last_updated_utc")
#: Consecutive pages whose runs are found together, before runs are joined across such blocks.
PAGES_IN_BLOCK = 1024


def number_pages(pages: DataFrame) -> DataFrame:
    """Adds page_no: the place of each page among those of its key, by (fetched_at, payload_id), from 1.

    Pages are numbered within a day and the days' totals added, so that a key fetched very often
    is dealt among tasks by day.
    """
    pages = pages.withColumn("_day", utc_date("fetched_at"))
    in_day = F.row_number().over(Window.partitionBy("object_key", "_day").orderBy("fetched_at", "payload_id"))
    earlier = Window.partitionBy("object_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = pages.groupBy("object_key", "_day").agg(F.count(F.lit(1)).alias("_pages"))
    days = days.select("object_key", "_day", F.coalesce(F.sum("_pages").over(earlier), F.lit(0)).alias("_before"))
    return (pages.withColumn("_in_day", in_day).join(days, ["object_key", "_day"])
            .withColumn("page_no", F.col("_before") + F.col("_in_day")).drop("_day", "_in_day", "_before"))


def consecutive_runs(rows: DataFrame, keys: list[str], position: str, block: int = PAGES_IN_BLOCK) -> DataFrame:
    """The longest runs of consecutive positions of each key, as first and last; NULL equals NULL in keys.

    Runs are found within blocks of positions first. Only their ends are compared across blocks,
    so that no task holds all positions of a key.
    """
    at = F.col(position)
    rows = rows.select(*keys, at.alias("_at"), F.floor(at / block).alias("_block")).distinct()
    inside = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy("_at"))
    parts = (rows.withColumn("_run", F.col("_at") - inside).groupBy(*keys, "_block", "_run")
             .agg(F.min("_at").alias("first"), F.max("_at").alias("last")))
    order = Window.partitionBy(*keys).orderBy("first")
    new = F.when(F.lag("last").over(order) + 1 == F.col("first"), 0).otherwise(1)
    joined = parts.withColumn("_new", new).withColumn("_run", F.sum("_new").over(order))
    return joined.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def ticker_attribute_periods(listing_payloads: DataFrame) -> DataFrame:
    """One row per listed element and longest run of its key's consecutive pages that hold it.

    valid_from is the time of the run's first page, valid_to that of the next page after it, NULL while
    the last page still has it. Failed, corrupt and empty pages count for nothing, and so do
    elements without a ticker and repetitions within a page. Attributes are compared exactly.
    """
    decoded = P.decode_listing(listing_payloads)
    pages = number_pages(P.catalog(decoded).where((F.col("state") == "ok") & (F.col("elements") > 0))
                         .select("object_key", "payload_id", "fetched_at"))
    elements = (decoded.where(F.col("state") == "ok").select("payload_id", F.inline("results"))
                .where(F.col("ticker").isNotNull()).join(pages.select("object_key", "payload_id", "page_no"), "payload_id"))
    runs = consecutive_runs(elements, ["object_key", *ATTRIBUTES], "page_no")
    time_of = lambda page, name: pages.select("object_key", F.col("page_no").alias(page), F.col("fetched_at").alias(name))
    return (runs.withColumn("after", F.col("last") + 1)
            .join(time_of("first", "valid_from"), ["object_key", "first"])
            .join(time_of("after", "valid_to"), ["object_key", "after"], "left")
            .select("object_key", *ATTRIBUTES, "valid_from", "valid_to"))


# DuckDB statement of the same result over the raw `listing_payloads` table, used as an independent check.

TICKER_ATTRIBUTE_PERIODS_SQL = f"""
WITH pages AS (
  SELECT object_key, payload_id, fetched_at, row_number() OVER k AS page_no, lead(fetched_at) OVER k AS next_at
  FROM ({P.DECODED_LISTING_SQL}) WHERE state = 'ok' AND elements > 0
  WINDOW k AS (PARTITION BY object_key ORDER BY fetched_at, payload_id)),
held AS (
  SELECT DISTINCT p.object_key, {', '.join('h.' + a for a in ATTRIBUTES)}, p.page_no, p.fetched_at, p.next_at
  FROM ({P.LISTING_HISTORY_SQL}) h JOIN pages p ON p.payload_id = h.payload_id WHERE h.ticker IS NOT NULL),
runs AS (SELECT *, page_no - row_number() OVER (PARTITION BY object_key, {', '.join(ATTRIBUTES)} ORDER BY page_no) AS run FROM held)
SELECT object_key, {', '.join(ATTRIBUTES)}, min(fetched_at) AS valid_from, arg_max_null(next_at, page_no) AS valid_to
FROM runs GROUP BY object_key, {', '.join(ATTRIBUTES)}, run
"""
