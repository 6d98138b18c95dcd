"""Command-line runner for the lake jobs and named queries.

    python -m tickerlake refresh-listing --tables DIR --lake ROOT
    python -m tickerlake load-bars --tables DIR --lake ROOT --run-id RUN
    python -m tickerlake clean-trades --tables DIR --lake ROOT
    python -m tickerlake record-runs --tables DIR --lake ROOT
    python -m tickerlake query NAME --tables DIR [--out PATH] [--show N]
    python -m tickerlake stream JOB --landing DIR --lake ROOT --checkpoint DIR [--available-now]

Streaming JOBs read Parquet files landing in --landing (for lake-refresh, the
subfolders listing/ and bars/) and keep their tables under --lake current:
clean-trades, daily-bars, validate-requests, route-events, notifications,
lake-refresh.

DIR holds the raw input tables, one Parquet file per table named after it.
Spark settings come from spark-submit or the environment as usual.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from tickerlake.plans import jobs, queries
from tickerlake.session import apply_recommended
from tickerlake import schemas
from tickerlake.sources.tables import read_table
from tickerlake.streaming import jobs as stream_jobs


def _named_queries() -> dict:
    found = {n: f for n, f in inspect.getmembers(queries, inspect.isfunction)
             if not n.startswith("_") and f.__module__ == queries.__name__}
    found.update({n[: -len("_query")]: f for n, f in inspect.getmembers(stream_jobs, inspect.isfunction)
                  if n.startswith("stream_") and n.endswith("_query")})
    return found


STREAM_JOBS = ("clean-trades", "daily-bars", "validate-requests", "route-events", "notifications",
               "lake-refresh")


def _start_stream(spark: SparkSession, args) -> None:
    def source(folder: str, schema):
        return spark.readStream.schema(schema).parquet(folder)

    target = jobs.Lake(args.lake)
    ckpt, land, now = args.checkpoint, args.landing.rstrip("/"), args.available_now
    if args.job == "clean-trades":
        q = stream_jobs.clean_trades_stream(source(land, schemas.TRADES), target.clean_trades, ckpt, now)
    elif args.job == "daily-bars":
        q = stream_jobs.daily_bars_stream(source(land, schemas.TRADES), target.clean_trades,
                                          target.path("gold/daily_bars"), ckpt, now)
    elif args.job == "validate-requests":
        q = stream_jobs.validate_requests_stream(source(land, schemas.TICKER_REQUESTS),
                                                 target.path("requests/verdicts"), ckpt, available_now=now)
    elif args.job == "route-events":
        q = stream_jobs.route_events_stream(source(land, schemas.BUS_EVENTS), target.path("events/dispatch"),
                                            ckpt, now)
    elif args.job == "notifications":
        q = stream_jobs.run_notifications_stream(source(land, schemas.BUS_EVENTS),
                                                 target.path("events/outbox"), ckpt, now)
    else:
        q = stream_jobs.lake_refresh_stream(source(f"{land}/listing", schemas.PAYLOADS),
                                            source(f"{land}/bars", schemas.BAR_PAYLOADS), target, ckpt, now)
    q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh-listing", "load-bars", "clean-trades", "record-runs"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--lake", required=True)
        if name == "load-bars":
            p.add_argument("--run-id", required=True)
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(_named_queries()))
    q.add_argument("--tables", required=True)
    q.add_argument("--out")
    q.add_argument("--show", type=int, default=20)
    st = sub.add_parser("stream")
    st.add_argument("job", choices=STREAM_JOBS)
    st.add_argument("--landing", required=True)
    st.add_argument("--lake", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--available-now", action="store_true",
                    help="process what has landed, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickerlake-{args.command}").getOrCreate()
    apply_recommended(spark)
    if args.command == "refresh-listing":
        changed = jobs.refresh_ticker_listing(read_table(spark, args.tables, "listing_payloads"),
                                              jobs.Lake(args.lake))
        print("dimension replaced" if changed else "no usable page: dimension left as it was")
    elif args.command == "load-bars":
        loaded = jobs.load_bars(read_table(spark, args.tables, "bar_payloads"), jobs.Lake(args.lake),
                                args.run_id)
        print("bars loaded" if loaded else "no usable bars: nothing written")
    elif args.command == "stream":
        _start_stream(spark, args)
    elif args.command == "record-runs":
        jobs.record_job_runs(read_table(spark, args.tables, "job_run_polls"),
                             read_table(spark, args.tables, "bus_events"), jobs.Lake(args.lake))
    elif args.command == "clean-trades":
        jobs.store_clean_trades(read_table(spark, args.tables, "trades"), jobs.Lake(args.lake))
    else:
        df = _named_queries()[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
