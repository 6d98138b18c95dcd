"""Structured Streaming jobs over landed inputs.

Each job reads its input as a file stream and applies the batch operators to
every micro-batch inside ``foreachBatch``. Progress is checkpointed, and
every batch's writes are idempotent: a batch replayed after a failure or a
restart leaves the same tables. Deduplication never relies on streaming
state that grows with all keys ever seen and never drops late rows: new rows
are checked against the stored table, read only in the partitions the batch
touches (the trade date or event date that copies of a row share).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas, settings
from tickerlake.functions.time import utc_date
from tickerlake.lineage import work_folder
from tickerlake.operators import bars as B
from tickerlake.operators import events as E
from tickerlake.operators import listing as L
from tickerlake.operators import requests as R
from tickerlake.operators import runs as RU
from tickerlake.operators import trades as TR
from tickerlake.plans.jobs import Lake, quarantine_payloads, stored_gold
from tickerlake.sources import lake
from tickerlake.sources import payloads as P
from tickerlake.sources.tables import stream_table


Launcher = Callable[[str, str, int], None]
LAUNCHES = "event_id long, job_name string, s3_key string, event_date date, batch int"


def _start(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_new_rows(batch: DataFrame, store: str, key: str, partition_col: str) -> DataFrame:
    """Append the batch's rows whose key is not stored yet; returns what was new.

    Rows sharing a key must be identical copies (a hash distinct keeps one).
    Copies share their partition value, so only the partitions the batch
    touches are read for the check.
    """
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    batch = batch.distinct()
    stored = lake.read_or_none(batch.sparkSession, store)
    if stored is not None and values:
        seen = stored.where(F.col(partition_col).isin(values)).select(partition_col, key)
        batch = batch.join(seen, [partition_col, key], "left_anti")
    lake.append(batch, store, partition_by=partition_col)
    return batch


# Trades ------------------------------------------------------------------------------

def _store_new_prints(batch: DataFrame, clean_store: str) -> DataFrame:
    prints = batch.select(*schemas.TRADE_COLUMNS).withColumn("trade_date", utc_date("traded_at"))
    return append_new_rows(prints, clean_store, "trade_id", "trade_date")


def clean_trades_stream(trades: DataFrame, clean_store: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Store each print once, however far apart its copies arrive."""
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        _store_new_prints(batch, clean_store)
    return _start(trades, batch_fn, checkpoint, available_now)


def daily_bars_stream(trades: DataFrame, clean_store: str, bars_store: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Keep daily bars current as prints stream in, late and repeated ones included.

    Each batch stores its new prints, then recomputes the bars of exactly the
    (ticker, date) groups it touched from the stored distinct prints, and
    rewrites those dates' bar partitions. Recomputing from stored prints makes
    a replayed batch harmless.
    """
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        first = lake.read_or_none(spark, clean_store) is None
        _store_new_prints(batch, clean_store)
        groups = batch.select("ticker", utc_date("traded_at").alias("trade_date")).distinct()
        dates = [r.trade_date for r in groups.select("trade_date").distinct().collect()]
        if dates:
            if first:
                # Before anything was stored, the batch's own prints are all there is.
                prints = batch.select(*schemas.TRADE_COLUMNS)
            else:
                prints = (spark.read.parquet(clean_store).where(F.col("trade_date").isin(dates))
                          .join(groups, ["ticker", "trade_date"], "left_semi"))
            fresh = TR.daily_bars(prints.select(*schemas.TRADE_COLUMNS))
            old = lake.read_or_none(spark, bars_store)
            if old is not None:
                kept = (old.where(F.col("trade_date").isin(dates))
                        .join(groups, ["ticker", "trade_date"], "left_anti")
                        .select(*fresh.columns))
                fresh = kept.unionByName(fresh)
            staged = lake.stage(fresh, f"{bars_store}/_staging")
            lake.write_partitions(staged, bars_store, "trade_date")
        batch.unpersist()
    return _start(trades, batch_fn, checkpoint, available_now)


# Requests and events -----------------------------------------------------------------

def validate_requests_stream(requests: DataFrame, verdict_store: str, checkpoint: str,
                             as_of: str = settings.DEFAULT_AS_OF,
                             available_now: bool = False) -> StreamingQuery:
    """Append one verdict per arriving request (file sink: exactly once)."""
    writer = (R.validate_requests(requests, as_of).writeStream
              .format("parquet").option("path", verdict_store)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def route_events_stream(events: DataFrame, dispatch_store: str, checkpoint: str,
                        available_now: bool = False, launch=None) -> StreamingQuery:
    """Route each fetch-done event once, copies arriving in any batch.

    Every event is recorded with its route, or its rejection reason. With a
    `launch(job_name, s3_key, event_id)` function, the job of each newly
    routed event is started (see operators.events.launch_routed) before the
    event is recorded; events recorded earlier are never launched again.
    """
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        routed = (E.dispatch_bronze_events(batch)
                  .withColumn("event_date", utc_date("event_time"))
                  .distinct())
        values = [r[0] for r in routed.select("event_date").distinct().collect()]
        stored = lake.read_or_none(batch.sparkSession, dispatch_store)
        if stored is not None and values:
            seen = stored.where(F.col("event_date").isin(values)).select("event_date", "event_id")
            routed = routed.join(seen, ["event_date", "event_id"], "left_anti")
        routed = lake.stage(routed, f"{dispatch_store}/_staging")
        if launch is not None:
            E.launch_routed(routed, launch)
        lake.append(routed, dispatch_store, partition_by="event_date")
    return _start(events, batch_fn, checkpoint, available_now)


def launches_stream(events: DataFrame, log: str, checkpoint: str, launch: Launcher | None = None,
                    available_now: bool = False) -> StreamingQuery:
    """Launch the job of every routed fetch-done event, once, and keep a durable log of the launches.

    A batch first logs its launches (event_id, job_name, s3_key), less those that other batches logged, in
    partitions of its own. Then ``launch(job_name, s3_key, event_id)`` starts them on the
    executors, and the log notes that the batch is launched. A batch that is retried after that starts
    nothing; one that stopped in between starts its jobs with the same event ids, by which the
    launcher tells a repetition. Copies of an event have its date, so only those dates of the log are read.
    The log belongs to one checkpoint.
    """
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = f"{log.rstrip('/')}/_launched/batch={batch_id}"
        if lake.committed(spark, done):
            return
        routed = (E.dispatch_bronze_events(batch).where(F.col("route").isin(settings.LISTING_JOB, settings.BARS_JOB))
                  .select("event_id", F.col("route").alias("job_name"), "s3_key", utc_date("event_time").alias("event_date")).distinct())
        logged = lake.read_or_none(spark, log, LAUNCHES)
        if logged is not None:
            dates = [r.event_date for r in routed.select("event_date").distinct().collect()]
            logged = logged.where(F.col("event_date").isin(dates) & (F.col("batch") != batch_id))
            routed = routed.join(logged, "event_id", "left_anti")
        lake.write_batch(routed, log, batch_id, ("event_date",))
        if launch is not None:
            own = lake.read_or_none(spark, log, LAUNCHES)
            if own is not None:
                E.launch_routed(own.where(F.col("batch") == batch_id).withColumnRenamed("job_name", "route"), launch)
        spark.range(1).write.mode("overwrite").parquet(done)
    return _start(events, batch_fn, checkpoint, available_now)


def read_launches(spark: SparkSession, log: str) -> DataFrame:
    """The launches logged so far: event_id, job_name and s3_key."""
    logged = lake.read_or_none(spark, log, LAUNCHES)
    return (spark.createDataFrame([], LAUNCHES) if logged is None else logged).select("event_id", "job_name", "s3_key")


NOTIFICATIONS = "job_run_id string, job_name string, state string, event_id long, event_time timestamp, subject string, message string, batch int"


def latest_event(terminal: DataFrame) -> DataFrame:
    """Per run, its latest terminal event."""
    return (terminal.where(F.col("job_run_id").isNotNull())
            .groupBy("job_run_id")
            .agg(F.max(F.struct("event_time", "event_id", "job_name", "state")).alias("e"))
            .select("job_run_id", "e.*"))


def with_message(events: DataFrame) -> DataFrame:
    """Terminal events as notifications: with a subject and a message."""
    return events.select(
        "job_run_id", "job_name", "state", "event_id", "event_time",
        F.lit(settings.NOTIFICATION_SUBJECT).alias("subject"),
        RU.notification_message(F.col("job_name"), F.col("state")).alias("message"))


def run_notifications_stream(events: DataFrame, outbox: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Append a notification for every run that a batch shows as finished.

    A batch appends in a partition of its own, which a retry replaces; nothing stored is
    read or rewritten. `current_notifications` shows one per run. The outbox belongs to one checkpoint.
    """
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch(with_message(latest_event(E.terminal_events(batch))), outbox, batch_id)
    return _start(events, batch_fn, checkpoint, available_now)


def current_notifications(spark: SparkSession, outbox: str) -> DataFrame:
    """The outbox with one notification per run, that of its latest event, however often or late events came."""
    stored = lake.read_or_none(spark, outbox, NOTIFICATIONS)
    return with_message(latest_event(spark.createDataFrame([], NOTIFICATIONS) if stored is None else stored))


# Lake refresh ------------------------------------------------------------------------

PAYLOAD_COLUMNS = ["payload_id", "object_key", "fetched_at", "http_status", "body"]


def payload_stream(listing: DataFrame, bars: DataFrame) -> DataFrame:
    """Both payload streams as one, tagged by kind."""
    return (listing.select(F.lit("listing").alias("kind"), *PAYLOAD_COLUMNS)
            .unionByName(bars.select(F.lit("bars").alias("kind"), *PAYLOAD_COLUMNS)))


def kind_of_key(object_key: Column) -> Column:
    """What a landed payload is, by its key alone: listing, bars or NULL."""
    return (F.when(object_key.endswith(settings.LISTING_KEY_SUFFIX), "listing")
            .when(object_key.endswith(settings.BARS_KEY_SUFFIX), "bars"))


def _newer(found: DataFrame, current: DataFrame | None) -> DataFrame:
    """Of usable payloads with elements, the latest per key, if later than the one in use."""
    order = F.struct("fetched_at", "payload_id")
    latest = found.groupBy("object_key").agg(F.max(order).alias("new"))
    if current is not None:
        latest = (latest.join(current.select("object_key", order.alias("old")), "object_key", "left")
                  .where(F.col("old").isNull() | (F.col("new") > F.col("old"))))
    return latest.select("object_key", F.col("new.payload_id").alias("payload_id"), F.col("new.fetched_at").alias("fetched_at"))


def refresh_batch(batch: DataFrame, target: Lake, buckets: int = 64) -> None:
    """Apply landed payloads (kind and PAYLOAD_COLUMNS) to the dimension, silver and gold.

    The batch is read more than once, so callers persist it.
    Which payload of each key is in use is stored last. Until then a retry finds the same
    new payloads and rewrites the same partitions; after that it finds none. Gold is rebuilt for
    tickers with new bars, and for those whose listing differs from the stored dimension.
    """
    spark = batch.sparkSession
    pages_in_use, documents_in_use = target.path("state/listing_pages"), target.path("state/bar_documents")
    old_pages, old_documents = lake.read_or_none(spark, pages_in_use), lake.read_or_none(spark, documents_in_use)
    decoded = {}
    for kind, decode in (("listing", P.decode_listing), ("bars", P.decode_bars)):
        payloads = batch.where(F.col("kind") == kind).drop("kind")
        decoded[kind] = decode(payloads).persist()
        quarantine_payloads(payloads, decoded[kind], kind, target)
    usable = {kind: found.where((F.col("state") == "ok") & (F.size("results") > 0)) for kind, found in decoded.items()}
    keys = ["object_key", "payload_id", "fetched_at"]

    # The new dimension: pages in use, less those replaced, and the new ones.
    new_pages = lake.stage(usable["listing"].join(_newer(usable["listing"], old_pages), keys, "left_semi")
                           .dropDuplicates(["object_key"]).select(*keys, "body"), target.path("state/_new_pages"))
    any_pages = not lake.is_empty(new_pages)
    stored_dimension = dimension = lake.read_or_none(spark, target.dimension, schemas.DIMENSION)
    if any_pages:
        pages = new_pages if old_pages is None else new_pages.unionByName(
            old_pages.select(new_pages.columns).join(new_pages, "object_key", "left_anti"))
        elements = P.decode_listing(pages.withColumn("http_status", F.lit(200))).select(F.inline("results"))
        dimension = lake.stage(elements.select(*L.DIMENSION_COLUMNS), target.path("state/_new_dimension"))

    # Silver: of each affected ticker, the stored bars of documents still in use and the new ones.
    newer = lake.stage(_newer(usable["bars"], old_documents), target.path("state/_newer_documents"))
    new_documents = lake.stage(usable["bars"].join(newer, keys, "left_semi").select(*keys, F.col("doc_ticker").alias("ticker")).distinct(),
                               target.path("state/_new_documents"))
    new_bars = B.bar_rows(usable["bars"].join(new_documents, keys, "left_semi").dropDuplicates(["object_key"]), "object_key")
    affected = new_documents.select("ticker")
    if old_documents is not None:
        affected = affected.union(old_documents.join(new_documents, "object_key", "left_semi").select("ticker"))
    affected = lake.stage(affected.distinct(), target.path("state/_affected_tickers"))
    only_new = False  # whether silver holds no bars but this batch's
    if not lake.is_empty(affected):
        stored = lake.read_tickers(spark, target.silver_bars, schemas.STORED_SILVER, affected)
        only_new = stored is None
        if stored is not None:
            # Spark replaces partitions only after it has written all of them, so what is stored can be read meanwhile.
            new_bars = new_bars.unionByName(stored.join(new_documents, "object_key", "left_anti"))
        lake.write_tickers(schemas.conform(new_bars, schemas.STORED_SILVER), target.silver_bars, affected)

    if dimension is not None:
        if stored_dimension is None:  # the first one: all bars stored so far wait for it
            silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS)
            if silver is not None and not only_new:
                affected = lake.stage(silver.select("ticker").distinct(), target.path("state/_gold_tickers"))
        else:
            if any_pages:
                affected = lake.stage(affected.union(_differing(stored_dimension, dimension)).distinct(), target.path("state/_gold_tickers"))
            silver = lake.read_tickers(spark, target.silver_bars, schemas.SILVER_BARS, affected)
        if silver is not None:
            lake.write_tickers(B.gold_bars(dimension, silver), target.gold_bars, affected)
    if any_pages:
        lake.write_snapshot(dimension, target.dimension)
        lake.upsert_latest(new_pages, pages_in_use, ["object_key"], ["fetched_at", "payload_id"], buckets)
    lake.upsert_latest(new_documents, documents_in_use, ["object_key"], ["fetched_at", "payload_id"], buckets)
    for kept in decoded.values():
        kept.unpersist()


def _differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tickers whose listings, as gold shows them, aren't the same in both dimensions."""
    columns = list(schemas.GOLD_DIMENSION_COLUMNS)
    counted = (before.select(*columns, F.lit(-1).alias("n")).union(after.select(*columns, F.lit(1)))
               .groupBy(*columns).agg(F.sum("n").alias("n")))
    return counted.where(F.col("n") != 0).select("ticker").distinct()


def lake_refresh_stream(listing: DataFrame, bars: DataFrame, target: Lake, checkpoint: str,
                        available_now: bool = False, buckets: int = 64) -> StreamingQuery:
    """Keep the dimension, silver and gold current as payloads land.

    Per object key the latest usable non-empty payload wins by (fetched_at,
    payload_id), whatever the arrival order: an older payload arriving late never replaces a newer one.
    Listing pages are applied before the bars of the same batch. Bars that
    arrive before any dimension are stored in silver, and gold is built once a
    dimension lands. `buckets` splits the tables of payloads in use: a batch
    rewrites only the buckets its keys fall in, so raise it with the number
    of keys.
    """
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        refresh_batch(batch, target, buckets)
        batch.unpersist()
    return _start(payload_stream(listing, bars), batch_fn, checkpoint, available_now)


def bronze_refresh_stream(landed: DataFrame, target: Lake, checkpoint: str,
                          available_now: bool = False, buckets: int = 64) -> StreamingQuery:
    """Keep the lake current from one stream of landed payloads, told apart by their keys.

    Payloads with other keys go to the lake's table of rejects with a reason.
    """
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        sorted_out = batch.withColumn("kind", kind_of_key(F.col("object_key"))).persist()
        rejected = sorted_out.where(F.col("kind").isNull()).select(
            *PAYLOAD_COLUMNS, F.when(F.coalesce("object_key", F.lit("")) == "", "missing_key").otherwise("unknown_key").alias("reason"))
        lake.write_batch(rejected, target.rejected, batch_id)
        refresh_batch(sorted_out.where(F.col("kind").isNotNull()).select("kind", *PAYLOAD_COLUMNS), target, buckets)
        sorted_out.unpersist()
    return _start(landed, batch_fn, checkpoint, available_now)


# Queries over the input tables read as streams ------------------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _waiting(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table's files as a stream, in batches bounded by bytes."""
    return stream_table(spark, tables_dir, name, max_bytes_per_trigger=settings.STREAM_BATCH_BYTES)


def stream_clean_trades_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade table read as a stream, stored once per print; returns the store."""
    work = work_folder(spark, "clean_trades")
    _run(clean_trades_stream(_waiting(spark, tables_dir, "trades"),
                             f"{work}/clean", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/clean").select(*schemas.TRADE_COLUMNS)


def stream_daily_bars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars maintained from the trade table read as a stream."""
    work = work_folder(spark, "daily_bars")
    _run(daily_bars_stream(_waiting(spark, tables_dir, "trades"), f"{work}/clean",
                           f"{work}/bars", f"{work}/checkpoint", available_now=True))
    cols = [f.name for f in schemas.SILVER_BARS.fields]
    return spark.read.parquet(f"{work}/bars").select(*cols)


def stream_validate_requests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the request table read as a stream."""
    work = work_folder(spark, "validate_requests")
    _run(validate_requests_stream(_waiting(spark, tables_dir, "ticker_requests"),
                                  f"{work}/verdicts", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/verdicts")


def stream_route_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of fetch-done events from the bus table read as a stream."""
    work = work_folder(spark, "route_events")
    _run(route_events_stream(_waiting(spark, tables_dir, "bus_events"),
                             f"{work}/dispatch", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/dispatch").select("event_id", "event_time", "s3_key", "route")


def stream_run_notifications_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification outbox built from the bus table read as a stream."""
    work = work_folder(spark, "run_notifications")
    _run(run_notifications_stream(_waiting(spark, tables_dir, "bus_events"),
                                  f"{work}/outbox", f"{work}/checkpoint", available_now=True))
    return current_notifications(spark, f"{work}/outbox").drop("event_time")


def stream_lake_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after the payload tables are read as streams."""
    work = work_folder(spark, "lake_refresh")
    target = Lake(f"{work}/lake")
    _run(lake_refresh_stream(_waiting(spark, tables_dir, "listing_payloads"),
                             _waiting(spark, tables_dir, "bar_payloads"),
                             target, f"{work}/checkpoint", available_now=True))
    return stored_gold(spark, target)


# DuckDB statement of the notification outbox over the raw `bus_events`
# table, used as an independent check of run_notifications_stream.

STREAM_RUN_NOTIFICATIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT event_id, event_time, job_run_id, job_name, state
  FROM ({E.TERMINAL_EVENTS_SQL}) WHERE job_run_id IS NOT NULL),
l AS (SELECT job_run_id, arg_max(event_id, (event_time, event_id)) AS event_id FROM t GROUP BY job_run_id)
SELECT t.job_run_id, t.job_name, t.state, t.event_id, 'ETL Job Notification' AS subject,
       'ETL job ''' || coalesce(t.job_name, 'None') || ''' completed with status: '
         || coalesce(t.state, 'None') || '.' AS message
FROM t JOIN l ON l.job_run_id = t.job_run_id AND l.event_id = t.event_id
"""
