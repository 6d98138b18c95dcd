"""Job runs: outcomes from status polls, the run ledger and notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.functions.time import utc_date
from tickerlake.operators.events import detail_fields, match_events


def _outcome_aggregates(polls: DataFrame, max_polls: int) -> list[Column]:
    """Per run: first terminal (poll_no, state) and last counted (poll_no, state).

    Repeated polls are identical, so min and max need no deduplication.
    """
    counted = F.col("state").isNotNull() & (F.col("poll_no") <= max_polls)
    terminal = counted & F.col("state").isin(*settings.TERMINAL_STATES)
    return [
        F.min(F.when(terminal, F.struct("poll_no", "state"))).alias("first_terminal"),
        F.max(F.when(counted, F.struct("poll_no", "state"))).alias("last_counted"),
        F.min("job_name").alias("job_name"),
        F.min("polled_at").alias("started_at"),
    ]


def _outcome_columns() -> list[Column]:
    t, last = F.col("first_terminal"), F.col("last_counted")
    return [
        F.coalesce(t["state"], last["state"]).alias("final_state"),
        F.coalesce(t["poll_no"], last["poll_no"]).alias("polls_used"),
        t.isNull().alias("timed_out"),
    ]


def run_outcomes(polls: DataFrame, max_polls: int = settings.MAX_POLLS) -> DataFrame:
    """Per run with a counted poll: the first terminal state, else the last seen."""
    per_run = polls.groupBy("job_run_id").agg(*_outcome_aggregates(polls, max_polls))
    return (per_run.where(F.col("last_counted").isNotNull())
            .select("job_run_id", "job_name", *_outcome_columns(), "started_at"))


def output_key(input_key: Column) -> Column:
    """Where a run writes, derived from the key it read."""
    bars = F.regexp_extract(input_key, r"(?s)\A" + settings.BRONZE_PREFIX + r"(.*)"
                            + settings.BARS_KEY_SUFFIX.replace(".", r"\.") + r"\z", 1)
    is_bars = input_key.rlike(r"(?s)\A" + settings.BRONZE_PREFIX + r".*"
                              + settings.BARS_KEY_SUFFIX.replace(".", r"\.") + r"\z")
    return (F.when(is_bars, F.concat(F.lit(settings.GOLD_PREFIX), bars, F.lit(settings.GOLD_SUFFIX)))
            .when(input_key.endswith(settings.LISTING_KEY_SUFFIX), F.lit(settings.LISTING_OUTPUT_KEY)))


def completion_events(events: DataFrame) -> DataFrame:
    """JobCompletion events from the job trigger, with their detail fields."""
    return detail_fields(match_events(events, [settings.JOB_COMPLETION]),
                         ("status", "s3_key", "job_run_id"))


def track_job_runs(polls: DataFrame, events: DataFrame,
                   max_polls: int = settings.MAX_POLLS) -> DataFrame:
    """The run ledger: per run, outcome, time-out flag, input and output keys."""
    per_run = polls.groupBy("job_run_id").agg(*_outcome_aggregates(polls, max_polls))
    inputs = (completion_events(events).where(F.col("job_run_id").isNotNull())
              .groupBy("job_run_id")
              .agg(F.max_by("s3_key", F.struct("event_time", "event_id")).alias("input_key")))
    t, last = F.col("first_terminal"), F.col("last_counted")
    return (per_run.join(inputs, "job_run_id", "left")
            .select("job_run_id", "job_name",
                    F.coalesce(t["state"], last["state"]).alias("final_state"),
                    t.isNull().alias("timed_out"),
                    "input_key",
                    output_key(F.col("input_key")).alias("output_key"),
                    "started_at"))


def encode_completion_events(tracked: DataFrame) -> DataFrame:
    """One completion event per tracked run, its detail as compact JSON text."""
    detail = F.to_json(
        F.struct(F.col("job_name"), F.col("job_run_id"),
                 F.col("final_state").alias("status"), F.col("input_key").alias("s3_key")),
        {"ignoreNullFields": "false"})
    return tracked.select("job_run_id",
                          F.lit(settings.JOB_COMPLETION[0]).alias("source"),
                          F.lit(settings.JOB_COMPLETION[1]).alias("detail_type"),
                          detail.alias("detail"))


def notification_message(job_name: Column, state: Column) -> Column:
    """ETL job '<job>' completed with status: <state>. (NULL written as None)."""
    return F.concat(F.lit("ETL job '"), F.coalesce(job_name, F.lit("None")),
                    F.lit("' completed with status: "), F.coalesce(state, F.lit("None")), F.lit("."))


def render_notifications(tracked: DataFrame, base_url: str = settings.LAKE_BASE_URL) -> DataFrame:
    """Subject, short message and long message with an output link, per run."""
    short = notification_message(F.col("job_name"), F.col("final_state"))
    link = F.concat(F.lit(" Output available in S3: " + base_url.rstrip("/") + "/"), F.col("output_key"))
    return tracked.select(
        "job_run_id",
        F.lit(settings.NOTIFICATION_SUBJECT).alias("subject"),
        short.alias("short_message"),
        F.when(F.col("output_key").isNull(), short).otherwise(F.concat(short, link)).alias("long_message"))


def job_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Per job and UTC day of a run's first poll: runs by outcome."""
    def count_state(s: str) -> Column:
        return F.count(F.when(F.col("final_state") == s, True)).alias(s.lower())

    return (outcomes.groupBy("job_name", utc_date("started_at").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 count_state("SUCCEEDED").alias("succeeded"),
                 count_state("FAILED").alias("failed"),
                 count_state("STOPPED").alias("stopped"),
                 F.count(F.when(F.col("timed_out"), True)).alias("timed_out")))


def runs_to_relaunch(tracked: DataFrame) -> DataFrame:
    """Input keys whose latest run did not succeed within the polls."""
    latest = (tracked.where(F.col("input_key").isNotNull())
              .groupBy("input_key")
              .agg(F.max(F.struct("started_at", "job_run_id", "job_name", "final_state", "timed_out"))
                   .alias("r")))
    r = F.col("r")
    failed = r["timed_out"] | ~F.coalesce(r["final_state"] == "SUCCEEDED", F.lit(False))
    return (latest.where(failed)
            .select("input_key", r["job_run_id"].alias("job_run_id"), r["job_name"].alias("job_name"),
                    r["final_state"].alias("final_state"), r["timed_out"].alias("timed_out")))


# DuckDB statements of the same results over the raw `job_run_polls` and
# `bus_events` tables, used as independent checks of the operators above.

PER_RUN_SQL = """
SELECT job_run_id, min(job_name) AS job_name, min(polled_at) AS started_at,
  min(poll_no) FILTER (WHERE state IN ('SUCCEEDED', 'FAILED', 'STOPPED') AND poll_no <= 10) AS term_poll,
  max(poll_no) FILTER (WHERE state IS NOT NULL AND poll_no <= 10) AS last_poll
FROM (SELECT DISTINCT * FROM job_run_polls) GROUP BY job_run_id
"""

RUN_STATES_SQL = f"""
SELECT r.*, coalesce(t.state, l.state) AS final_state, coalesce(r.term_poll, r.last_poll) AS polls_used,
       r.term_poll IS NULL AS timed_out
FROM ({PER_RUN_SQL}) r
LEFT JOIN (SELECT DISTINCT job_run_id, poll_no, state FROM job_run_polls WHERE state IS NOT NULL) t
  ON t.job_run_id = r.job_run_id AND t.poll_no = r.term_poll
LEFT JOIN (SELECT DISTINCT job_run_id, poll_no, state FROM job_run_polls WHERE state IS NOT NULL) l
  ON l.job_run_id = r.job_run_id AND l.poll_no = r.last_poll
"""

RUN_OUTCOMES_SQL = f"""
SELECT job_run_id, job_name, final_state, CAST(polls_used AS INT) AS polls_used, timed_out
FROM ({RUN_STATES_SQL}) WHERE last_poll IS NOT NULL
"""

_INPUTS_SQL = """
SELECT json_extract_string(jd, '$.job_run_id') AS job_run_id,
       arg_max_null(CASE WHEN json_type(jd, '$.s3_key') = 'VARCHAR' THEN json_extract_string(jd, '$.s3_key') END,
               (event_time, event_id)) AS input_key
FROM (SELECT *, CASE WHEN json_valid(detail) THEN detail END AS jd FROM bus_events)
WHERE source = 'app.job_trigger' AND detail_type = 'JobCompletion'
  AND coalesce(json_type(jd) = 'OBJECT', false)
  AND json_type(jd, '$.job_run_id') = 'VARCHAR'
GROUP BY 1
"""

TRACKED_RUNS_SQL = f"""
SELECT s.job_run_id, s.job_name, s.final_state, s.timed_out, i.input_key,
  CASE WHEN regexp_full_match(i.input_key, 'bronzeLayer/(.*)userData\\.json', 's')
         THEN 'goldenLayer/' || regexp_extract(i.input_key, '^bronzeLayer/(.*)userData\\.json$', 1, 's') || 'StockData'
       WHEN ends_with(i.input_key, 'allTickersData.json') THEN 'silverLayer/allTickersTransform/' END AS output_key,
  s.started_at
FROM ({RUN_STATES_SQL}) s LEFT JOIN ({_INPUTS_SQL}) i ON i.job_run_id = s.job_run_id
"""

TRACK_JOB_RUNS_SQL = f"""
SELECT job_run_id, job_name, final_state, timed_out, input_key, output_key FROM ({TRACKED_RUNS_SQL})
"""

RENDER_NOTIFICATIONS_SQL = f"""
SELECT job_run_id, 'ETL Job Notification' AS subject,
  'ETL job ''' || coalesce(job_name, 'None') || ''' completed with status: ' || coalesce(final_state, 'None') || '.'
    AS short_message,
  'ETL job ''' || coalesce(job_name, 'None') || ''' completed with status: ' || coalesce(final_state, 'None') || '.'
    || CASE WHEN output_key IS NULL THEN '' ELSE ' Output available in S3: https://lake.invalid/' || output_key END
    AS long_message
FROM ({TRACKED_RUNS_SQL})
"""

JOB_FAILURE_RATES_SQL = f"""
SELECT job_name, CAST(timezone('UTC', started_at) AS DATE) AS run_date, count(*) AS runs,
  count(*) FILTER (WHERE final_state = 'SUCCEEDED') AS succeeded,
  count(*) FILTER (WHERE final_state = 'FAILED') AS failed,
  count(*) FILTER (WHERE final_state = 'STOPPED') AS stopped,
  count(*) FILTER (WHERE timed_out) AS timed_out
FROM ({RUN_STATES_SQL}) WHERE last_poll IS NOT NULL GROUP BY 1, 2
"""

RUNS_TO_RELAUNCH_SQL = f"""
WITH l AS (
  SELECT input_key, arg_max(job_run_id, (started_at, job_run_id)) AS job_run_id
  FROM ({TRACKED_RUNS_SQL}) WHERE input_key IS NOT NULL GROUP BY input_key)
SELECT l.input_key, t.job_run_id, t.job_name, t.final_state, t.timed_out
FROM l JOIN ({TRACKED_RUNS_SQL}) t ON t.job_run_id = l.job_run_id
WHERE t.timed_out OR coalesce(t.final_state <> 'SUCCEEDED', true)
"""
