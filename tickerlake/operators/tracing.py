"""Where each bar request stands, and which dates are still to be fetched."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.functions.time import utc_date
from tickerlake.operators import requests as R
from tickerlake.operators.runs import completion_events
from tickerlake.sources import payloads as P


def first_at_or_after(rows: DataFrame, events: DataFrame, key: str, at: str, found: str) -> DataFrame:
    """Adds to each row the earliest event of its key at or after its own time, or NULL.

    Both tables have ``key`` and ``at``. Rows and events of a key meet day by day; for rows
    with no later event on their day, the first one of the following days counts. A key with very many
    events is thus dealt among tasks, and no pairs are formed.
    """
    both = (rows.withColumn("_is_row", F.lit(True))
            .unionByName(events.select(key, at, F.lit(False).alias("_is_row")), allowMissingColumns=True)
            .withColumn("_day", utc_date(at)).withColumn("_event", F.when(~F.col("_is_row"), F.col(at))))
    following = Window.partitionBy(key).orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = both.groupBy(key, "_day").agg(F.min("_event").alias("_first"))
    days = days.select(key, "_day", F.min("_first").over(following).alias("_later"))
    # The range from the current row on holds all rows of the same time, so events at that time count.
    same_day = Window.partitionBy(key, "_day").orderBy(at).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return (both.withColumn("_today", F.min("_event").over(same_day)).where("_is_row")
            .join(days, [key, "_day"]).withColumn(found, F.coalesce("_today", "_later"))
            .select(*rows.columns, found))


def trace_requests(requests: DataFrame, bar_payloads: DataFrame, events: DataFrame,
                   as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Every request with the stage it has reached, and since when.

    Stages, in order: rejected, unfetched, fetch_failed, corrupt, waiting (landed, but no job has run over it
    since), loaded and job_failed. A request's document is its earliest usable one.
    """
    catalog = P.catalog(P.decode_bars(bar_payloads)).where(F.col("request_id").isNotNull())
    fetched = catalog.groupBy("request_id").agg(
        F.max("fetched_at").alias("last_fetch"), F.max(F.col("http_status") == 200).alias("answered"),
        F.min(F.when(F.col("state") == "ok", F.struct("fetched_at", "payload_id", "object_key"))).alias("document"))
    runs = completion_events(events).select(F.col("s3_key").alias("object_key"), F.col("event_time").alias("landed_at"), "status")
    last_run = runs.groupBy("object_key").agg(F.max("landed_at").alias("last_run"))
    landed = (fetched.where(F.col("document").isNotNull())
              .select("request_id", F.col("document.object_key").alias("object_key"), F.col("document.fetched_at").alias("landed_at")))
    succeeded = runs.where((F.col("status") == "SUCCEEDED") & F.col("object_key").isNotNull()).drop("status")
    landed = (first_at_or_after(landed, succeeded, "object_key", "landed_at", "loaded_at")
              .join(last_run, "object_key", "left").drop("object_key"))
    stages = [
        ("rejected", F.col("verdict") != "ok", "submitted_at"),
        ("unfetched", F.col("last_fetch").isNull(), "submitted_at"),
        ("fetch_failed", ~F.col("answered"), "last_fetch"),
        ("corrupt", F.col("landed_at").isNull(), "last_fetch"),
        ("waiting", F.col("last_run").isNull() | (F.col("last_run") < F.col("landed_at")), "landed_at"),
        ("loaded", F.col("loaded_at").isNotNull(), "loaded_at"),
        ("job_failed", F.lit(True), "last_run")]
    stage = F.coalesce(*[F.when(reached, F.struct(F.lit(name).alias("stage"), F.col(since).alias("stage_at")))
                         for name, reached, since in stages])
    return (requests.select("request_id", "submitted_at", R.verdict(as_of).alias("verdict"))
            .join(fetched.drop("document"), "request_id", "left").join(landed, "request_id", "left")
            .select("request_id", stage.alias("s")).select("request_id", "s.*"))


def ranges_left_to_fetch(requests: DataFrame, bar_payloads: DataFrame, as_of: str = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per ticker, the longest date ranges that valid requests want and no served request covers.

    ``requests`` in the result counts those, none of them served, that want a day of the range.

    A sweep over each ticker's dates: requests add one where they start and take it away after their end.
    They are summed per ticker and date first, so the calendar bounds what a task holds of one ticker.
    """
    served = (P.catalog(P.decode_bars(bar_payloads)).where((F.col("state") == "ok") & F.col("request_id").isNotNull())
              .select("request_id", F.lit(True).alias("served")).distinct())
    wanted = (R.valid_requests(requests, as_of).join(served, "request_id", "left")
              .withColumn("served", F.coalesce("served", F.lit(False)).cast("int")))
    change = lambda date, by: F.struct(F.col(date).alias("date"), F.lit(by).alias("by"))
    edges = wanted.withColumn("after", F.date_add("end_date", 1)).select(
        "tickerName", "served", F.inline(F.array(change("start_date", 1), change("after", -1))))
    count = lambda served, by: F.when((F.col("served") == served) & (F.col("by") == by), 1).otherwise(0)
    dates = edges.groupBy("tickerName", "date").agg(
        F.sum(F.col("served") * F.col("by")).alias("covered"), F.sum(count(0, 1)).alias("started"), F.sum(count(0, -1)).alias("ended"))
    order = Window.partitionBy("tickerName").orderBy("date")
    # Each date opens a stretch up to the next one, in which the same requests want every day.
    stretches = dates.select(
        "tickerName", "date", "started", F.lead("date").over(order).alias("until"), F.sum("covered").over(order).alias("covered"),
        F.sum(F.col("started") - F.col("ended")).over(order).alias("waiting")).withColumn("left", (F.col("covered") == 0) & (F.col("waiting") > 0))
    opens = F.col("left") & ~F.coalesce(F.lag("left").over(order), F.lit(False))
    left = stretches.withColumn("opens", opens).withColumn("range", F.sum(F.col("opens").cast("int")).over(order)).where("left")
    # Those waiting when the range opens, and those that start later in it.
    return (left.groupBy("tickerName", "range")
            .agg(F.min("date").alias("range_start"), F.date_sub(F.max("until"), 1).alias("range_end"),
                 F.sum(F.when(F.col("opens"), F.col("waiting")).otherwise(F.col("started"))).alias("requests"))
            .drop("range"))


# DuckDB statements of the same results over the raw tables, used as independent checks of the operators above.

TRACE_REQUESTS_SQL = f"""
WITH docs AS (SELECT * FROM ({P.DECODED_BARS_SQL})),
f AS (SELECT request_id, max(fetched_at) AS last_fetch, bool_or(http_status = 200) AS answered FROM docs GROUP BY 1),
d AS (SELECT DISTINCT ON (request_id) request_id, object_key, fetched_at FROM docs WHERE state = 'ok' ORDER BY request_id, fetched_at, payload_id),
runs AS (SELECT event_time, json_extract_string(jd, '$.s3_key') AS s3_key, json_extract_string(jd, '$.status') = 'SUCCEEDED' AS fine
         FROM (SELECT *, CASE WHEN json_valid(detail) THEN detail END AS jd FROM bus_events)
         WHERE source = 'app.job_trigger' AND detail_type = 'JobCompletion' AND json_type(jd, '$.s3_key') = 'VARCHAR'),
r AS (SELECT d.request_id, min(event_time) FILTER (WHERE fine) AS loaded_at, max(event_time) AS last_run
      FROM d JOIN runs ON runs.s3_key = d.object_key AND runs.event_time >= d.fetched_at GROUP BY 1)
SELECT v.request_id,
  CASE WHEN verdict <> 'ok' THEN 'rejected' WHEN f.last_fetch IS NULL THEN 'unfetched' WHEN NOT f.answered THEN 'fetch_failed'
       WHEN d.fetched_at IS NULL THEN 'corrupt' WHEN r.last_run IS NULL THEN 'waiting' WHEN r.loaded_at IS NOT NULL THEN 'loaded' ELSE 'job_failed' END AS stage,
  CASE WHEN verdict <> 'ok' OR f.last_fetch IS NULL THEN submitted_at WHEN NOT f.answered OR d.fetched_at IS NULL THEN f.last_fetch
       WHEN r.last_run IS NULL THEN d.fetched_at ELSE coalesce(r.loaded_at, r.last_run) END AS stage_at
FROM ({R.VERDICTS_SQL}) v LEFT JOIN f ON f.request_id = v.request_id LEFT JOIN d ON d.request_id = v.request_id
LEFT JOIN r ON r.request_id = v.request_id
"""

RANGES_LEFT_TO_FETCH_SQL = f"""
WITH served AS (SELECT DISTINCT request_id FROM ({P.DECODED_BARS_SQL}) WHERE state = 'ok'),
w AS (SELECT v.*, request_id IN (SELECT request_id FROM served WHERE request_id IS NOT NULL) AS served FROM ({R.VALID_REQUESTS_SQL}) v),
days AS (SELECT tickerName, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day, served FROM w),
open_days AS (SELECT tickerName, day FROM days GROUP BY 1, 2 HAVING NOT bool_or(served)),
runs AS (SELECT tickerName, min(day) AS range_start, max(day) AS range_end
         FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY tickerName ORDER BY day) AS INT) AS run FROM open_days) GROUP BY tickerName, run)
SELECT r.tickerName, range_start, range_end, count(*) AS requests
FROM runs r JOIN w ON w.tickerName = r.tickerName AND NOT w.served AND w.start_date <= r.range_end AND w.end_date >= r.range_start
GROUP BY 1, 2, 3
"""
