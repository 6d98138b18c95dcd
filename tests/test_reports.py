"""Reports checked against brute force or tolerance rules."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tickerlake.operators import bars as B
from tickerlake.operators import listing as L
from tickerlake.operators import trades as TR
from tickerlake.plans import queries as Q
from tickerlake.sources.tables import read_table


def _components(history_rows):
    """Brute-force connected components by repeated merging of sets."""
    groups = {}
    by_ident = defaultdict(set)
    for r in history_rows:
        if r.ticker is None:
            continue
        groups.setdefault(r.ticker, {r.ticker})
        for kind, v in (("c", r.cik), ("f", r.composite_figi)):
            if v:
                by_ident[(kind, v)].add(r.ticker)
    parent = {t: t for t in groups}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for members in by_ident.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for t in groups:
        comp[find(t)].append(t)
    return {t: (min(ms, key=lambda s: s.encode()), len(ms)) for ms in comp.values() for t in ms}


def test_issuer_groups_match_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        history = L.listing_history(read_table(spark, f"{data_root}/{folder}", "listing_payloads"))
        expected = _components(history.collect())
        got = {r.ticker: (r.group_id, r.group_size) for r in L.issuer_groups(history).collect()}
        assert got == expected


def test_issuer_groups_chain(spark):
    # Made-up identifiers: A-B share a cik, B-C a figi, D stands alone.
    rows = [("A", "1", None), ("B", "1", "F"), ("C", None, "F"), ("D", "", ""), ("E", "2", None)]
    history = spark.createDataFrame(rows, "ticker string, cik string, composite_figi string")
    got = {r.ticker: (r.group_id, r.group_size) for r in L.issuer_groups(history).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}


def test_approx_distinct_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.1"
    approx = Q.approx_distinct_tickers_per_day(spark, tables)
    trades = read_table(spark, tables, "trades")
    exact = (trades.groupBy(F.to_date(F.col("traded_at")).alias("trade_date"))
             .agg(F.count_distinct("ticker").alias("exact"), F.count_distinct("trade_id").alias("prints_exact")))
    joined = approx.join(exact, "trade_date", "full_outer").collect()
    for r in joined:
        assert abs(r.tickers - r.exact) <= 0.05 * r.exact
        assert r.prints == r.prints_exact


def test_approx_quantile_ranks_within_one_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = {(r.ticker, r.trade_date): r for r in Q.approx_price_quantiles(spark, tables).collect()}
    prices = defaultdict(list)
    for r in TR.clean_trades(read_table(spark, tables, "trades")).select(
            "ticker", F.to_date("traded_at").alias("d"), "price").collect():
        prices[(r.ticker, r.d)].append(r.price)
    assert set(approx) == set(prices)
    for key, ps in prices.items():
        ps.sort()
        n = len(ps)
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, approx[key].median_price), (0.95, approx[key].p95_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(ps) if p == got]
            assert any(abs(rk - target) <= slack for rk in ranks), (key, q, got)


def test_bar_coverage_weekday_arithmetic(spark):
    import datetime as dt
    from tickerlake import schemas
    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 10), None]  # Fri, Sat, Wed
    bars = spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1) for d in days]
                                 + [("B", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1)], schemas.SILVER_BARS)
    got = {r.ticker: r for r in B.bar_coverage(bars).collect()}
    # Weekdays 5..10 Jan: Fri 5, Mon 8, Tue 9, Wed 10 -> two have no bar.
    assert (got["A"].bar_rows, got["A"].distinct_dates, got["A"].missing_weekdays) == (4, 3, 2)
    assert (got["B"].first_date, got["B"].missing_weekdays) == (None, 0)


def test_previous_page_across_days_and_ties(spark):
    import datetime as dt
    from tickerlake.operators.listing import with_previous_page
    t = dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
    rows = [("k", 5, t), ("k", 3, t), ("k", 9, t + dt.timedelta(hours=2)),      # tie on time, next day
            ("k", 1, t + dt.timedelta(days=5)), ("j", 7, t)]
    pages = spark.createDataFrame(rows, "object_key string, payload_id long, fetched_at timestamp")
    got = {r.payload_id: r.prev_id for r in with_previous_page(pages).collect()}
    assert got == {3: None, 5: 3, 9: 5, 1: 9, 7: None}
