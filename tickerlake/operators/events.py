"""Event-bus traffic: decoding details, matching rules and routing landed keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.functions.json import is_json_object_text, is_json_text, string_fields

DETAIL_FIELDS = ("status", "s3_key", "job_name", "job_run_id", "state")


def detail_fields(df: DataFrame, fields: Iterable[str] = DETAIL_FIELDS) -> DataFrame:
    """Adds each named detail field (a JSON string, else NULL) and detail_ok."""
    fields = tuple(fields)
    values = string_fields(F.col("detail"), fields)
    out = df.withColumn("detail_ok", is_json_object_text(F.col("detail")))
    return out.select("*", *[F.when(F.col("detail_ok"), values[n]).alias(n) for n in fields])


def decode_event_details(events: DataFrame) -> DataFrame:
    """Every event with its detail decoded into typed fields."""
    return (detail_fields(events)
            .select("event_id", "event_time", "source", "detail_type",
                    *DETAIL_FIELDS, "detail_ok"))


def rule_match(rules: Iterable[tuple[str, str]]) -> Column:
    """True when one single rule equals both source and detail_type."""
    cond = F.lit(False)
    for source, detail_type in rules:
        cond = cond | ((F.col("source") == F.lit(source)) & (F.col("detail_type") == F.lit(detail_type)))
    return F.coalesce(cond, F.lit(False))


def match_events(events: DataFrame,
                 rules: Iterable[tuple[str, str]] = settings.FETCH_DONE_RULES) -> DataFrame:
    """A pure filter: events some rule matches on source and detail type together."""
    return events.where(rule_match(rules))


def terminal_events(events: DataFrame,
                    rule: tuple[str, str] = settings.JOB_STATE_CHANGE,
                    states: Iterable[str] = settings.TERMINAL_STATES) -> DataFrame:
    """Job state changes reporting a finished run, with state, job and run id."""
    matched = detail_fields(match_events(events, [rule]), ("state", "job_name", "job_run_id"))
    return (matched.where(F.col("state").isin(*states))
            .select("event_id", "event_time", "source", "detail_type", "detail",
                    "state", "job_name", "job_run_id"))


def route(s3_key: Column) -> tuple[Column, Column]:
    """(route, reason) of a landed key by its suffix; first match wins."""
    missing = s3_key.isNull() | (s3_key == "")
    r = (F.when(missing, F.lit(None).cast("string"))
         .when(s3_key.endswith(settings.LISTING_KEY_SUFFIX), F.lit(settings.LISTING_JOB))
         .when(s3_key.endswith(settings.BARS_KEY_SUFFIX), F.lit(settings.BARS_JOB)))
    reason = (F.when(missing, F.lit("missing_key"))
              .when(r.isNull(), F.lit("unknown_key")))
    return r, reason


def route_by_suffix(events: DataFrame) -> DataFrame:
    """Every event routed by its detail s3_key, or rejected with a reason."""
    decoded = detail_fields(events, ("s3_key",))
    r, reason = route(F.col("s3_key"))
    return decoded.select("event_id", "s3_key", r.alias("route"), reason.alias("reason"))


def dispatch_bronze_events(events: DataFrame,
                           rules: Iterable[tuple[str, str]] = settings.FETCH_DONE_RULES) -> DataFrame:
    """Each distinct fetch-done event with the job its key launches, or why not."""
    # Deliveries of one event_id are identical rows, so a (hash) distinct keeps one.
    fetched = match_events(events, rules).distinct()
    decoded = detail_fields(fetched, ("s3_key",))
    r, reason = route(F.col("s3_key"))
    return decoded.select("event_id", "event_time", "s3_key",
                          F.coalesce(r, reason).alias("route"))





def launch_routed(routed: DataFrame, launch) -> None:
    """Start one job run per routed event through a caller-supplied launcher.

    `launch(job_name, s3_key, event_id)` runs on the executors and starts the
    job over the landed key. The event id is passed so the launcher can use it
    as an idempotency token: a task retried by Spark, or a batch replayed
    after a failure, then starts nothing twice. Rejected events launch nothing.
    """
    jobs = routed.where(F.col("route").isin(settings.LISTING_JOB, settings.BARS_JOB))

    def run(rows):
        for r in rows:
            launch(r.route, r.s3_key, r.event_id)

    jobs.select("route", "s3_key", "event_id").foreachPartition(run)

def encode_fetch_events(payloads: DataFrame, rule: tuple[str, str] = settings.BARS_FETCHED) -> DataFrame:
    """The fetch-done event each successfully landed payload announces.

    A fetch handler stores the payload and announces it only when the
    provider answered HTTP 200 with parseable JSON; failed fetches announce
    nothing. The detail is compact JSON: {"status": "success", "s3_key": key}.
    """
    landed = payloads.where((F.col("http_status") == 200) & is_json_text(F.col("body")))
    detail = F.to_json(F.struct(F.lit("success").alias("status"), F.col("object_key").alias("s3_key")),
                       {"ignoreNullFields": "false"})
    return landed.select("payload_id", F.lit(rule[0]).alias("source"),
                         F.lit(rule[1]).alias("detail_type"), detail.alias("detail"))


# DuckDB statements of the same results over the raw `bus_events` table, used
# as independent checks of the operators above.

def _detail_field_sql(name: str) -> str:
    return (f"CASE WHEN json_type(jd, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(jd, '$.{name}') END")


DETAIL_OK_SQL = "coalesce(json_type(jd) = 'OBJECT', false)"

DECODED_EVENTS_SQL = f"""
SELECT *, {DETAIL_OK_SQL} AS detail_ok,
  {', '.join(f"CASE WHEN {DETAIL_OK_SQL} THEN {_detail_field_sql(f)} END AS {f}" for f in DETAIL_FIELDS)}
FROM (SELECT *, CASE WHEN json_valid(detail) THEN detail END AS jd FROM bus_events)
"""

DECODE_EVENT_DETAILS_SQL = f"""
SELECT event_id, event_time, source, detail_type, status, s3_key, job_name, job_run_id, state, detail_ok
FROM ({DECODED_EVENTS_SQL})
"""

MATCH_EVENTS_SQL = """
SELECT * FROM bus_events
WHERE (source = 'app.listing_fetcher' AND detail_type = 'ListingFetched')
   OR (source = 'app.bars_fetcher' AND detail_type = 'BarsFetched')
"""

TERMINAL_EVENTS_SQL = f"""
SELECT event_id, event_time, source, detail_type, detail, state, job_name, job_run_id
FROM ({DECODED_EVENTS_SQL})
WHERE source = 'platform.jobs' AND detail_type = 'Job State Change'
  AND state IN ('SUCCEEDED', 'FAILED', 'STOPPED')
"""

_ROUTE_SQL = """CASE WHEN s3_key IS NULL OR s3_key = '' THEN NULL
  WHEN ends_with(s3_key, 'allTickersData.json') THEN 'listing_etl'
  WHEN ends_with(s3_key, 'userData.json') THEN 'bars_etl' END"""

ROUTE_BY_SUFFIX_SQL = f"""
SELECT event_id, s3_key, {_ROUTE_SQL} AS route,
  CASE WHEN s3_key IS NULL OR s3_key = '' THEN 'missing_key'
       WHEN ({_ROUTE_SQL}) IS NULL THEN 'unknown_key' END AS reason
FROM ({DECODED_EVENTS_SQL})
"""

DISPATCH_BRONZE_EVENTS_SQL = f"""
SELECT DISTINCT ON (event_id) event_id, event_time, s3_key,
  coalesce({_ROUTE_SQL}, CASE WHEN s3_key IS NULL OR s3_key = '' THEN 'missing_key' ELSE 'unknown_key' END) AS route
FROM ({DECODED_EVENTS_SQL})
WHERE (source = 'app.listing_fetcher' AND detail_type = 'ListingFetched')
   OR (source = 'app.bars_fetcher' AND detail_type = 'BarsFetched')
"""

ENCODE_FETCH_EVENTS_SQL = """
SELECT 'listing' AS kind, payload_id, 'app.listing_fetcher' AS source, 'ListingFetched' AS detail_type,
       CAST(json_object('status', 'success', 's3_key', object_key) AS VARCHAR) AS detail
FROM listing_payloads WHERE http_status = 200 AND coalesce(json_valid(body), false)
UNION ALL
SELECT 'bars' AS kind, payload_id, 'app.bars_fetcher' AS source, 'BarsFetched' AS detail_type,
       CAST(json_object('status', 'success', 's3_key', object_key) AS VARCHAR) AS detail
FROM bar_payloads WHERE http_status = 200 AND coalesce(json_valid(body), false)
"""
