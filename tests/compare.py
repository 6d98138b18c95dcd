"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math

import duckdb

RAW_TABLES = ("trades", "ticker_requests", "listing_payloads", "bar_payloads",
              "bus_events", "job_run_polls", "bronze_objects")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    """Rows sort by their values with floats cut to 6 significant digits."""
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def normalized(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual, expected) -> list:
    """Pairs of differing rows after an order-insensitive alignment."""
    return [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]


def assert_same_rows(spark_df, con, sql):
    expected = normalized(con.sql(sql).fetchall())
    actual = normalized([tuple(r) for r in spark_df.collect()])
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    diffs = same_rows(actual, expected)
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:2]}"
