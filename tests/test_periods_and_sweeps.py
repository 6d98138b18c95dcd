"""Runs, sweeps and joins in time against brute force on random small tables."""

import datetime as dt
import random

from tests.payload_builders import bar, bar_frame, bar_row
from tests.test_fetching import REQUESTS, request
from tickerlake.operators import periods, tracing
from tickerlake.operators.payloads import audit_documents

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_runs_are_joined_across_blocks(spark):
    rng = random.Random(1)
    rows = [(key, n) for key in ("a", None, "b") for n in range(60) if rng.random() < 0.8]
    found = periods.consecutive_runs(spark.createDataFrame(rows * 2, "key string, n long"), ["key"], "n", block=7).collect()
    held = set(rows)
    expected = {(k, n, next(m for m in range(n, 99) if (k, m + 1) not in held)) for k, n in rows if (k, n - 1) not in held}
    assert len(found) == len(expected) and {(r.key, r.first, r.last) for r in found} == expected


def test_pages_are_numbered_over_days(spark):
    pages = [("k", n, T0 + dt.timedelta(hours=5 * (n // 2))) for n in range(20)] + [("other", 99, T0)]
    found = periods.number_pages(spark.createDataFrame(pages, "object_key string, payload_id long, fetched_at timestamp")).collect()
    assert {r.payload_id: r.page_no for r in found} == {**{n: n + 1 for n in range(20)}, 99: 1}


def test_first_event_at_or_after_each_row(spark):
    rng = random.Random(2)
    time = lambda: T0 + dt.timedelta(hours=6 * rng.randrange(40))
    rows = [(n, rng.choice("xyz"), time()) for n in range(60)]
    events = [(rng.choice("xy"), time()) for _ in range(25)]
    found = tracing.first_at_or_after(spark.createDataFrame(rows, "n long, key string, at timestamp"),
                                      spark.createDataFrame(events * 2, "key string, at timestamp"), "key", "at", "next")
    expected = {n: min((at for k, at in events if k == key and at >= since), default=None) for n, key, since in rows}
    utc = lambda at: at and at.astimezone(dt.timezone.utc)
    assert {r.n: utc(r.next) for r in found.collect()} == expected


def test_left_ranges_are_wanted_days_without_a_served_request(spark):
    rng = random.Random(3)
    day = lambda n: (dt.date(2024, 1, 1) + dt.timedelta(days=n)).isoformat()
    spans = {n: (rng.choice(["AAA", "aaa"]), *sorted((rng.randrange(60), rng.randrange(60)))) for n in range(24)}
    served = {n for n in spans if rng.random() < 0.3}
    requests = spark.createDataFrame([request(n, t, day(a), day(b)) for n, (t, a, b) in spans.items()], REQUESTS)
    payloads = bar_frame(spark, [bar_row(n, spans[n][0], [], request_id=n, status=200 if n in served else 404) for n in spans if n % 5 or n in served])
    expected = set()
    for ticker in ("AAA", "aaa"):
        own = {n: range(a, b + 1) for n, (t, a, b) in spans.items() if t == ticker}
        left = {d for n, days in own.items() for d in days} - {d for n in own if n in served for d in own[n]}
        for first in (d for d in left if d - 1 not in left):
            last = next(d for d in range(first, 99) if d + 1 not in left)
            asking = sum(n not in served and days[0] <= last and days[-1] >= first for n, days in own.items())
            expected.add((ticker, day(first), day(last), asking))
    found = tracing.ranges_left_to_fetch(requests, payloads).collect()
    assert {(r.tickerName, str(r.range_start), str(r.range_end), r.requests) for r in found} == expected and len(found) == len(expected)


def test_documents_are_audited_by_their_own_claims(spark):
    texts = {'{"results": [1, {"a": []}], "count": 3, "next_url": "u"}\n': (True, 2, 3, True), ' {"results": [], "count": 3.0, "next_url": ""}': (True, 0, None, False),
             '{"results": {}, "count": "3"}': (True, None, None, False), '{"results": [1': (False, None, None, None), "[1]": (False, None, None, None),
             "{} {}": (False, None, None, None), '{\n"count": null}\n\n': (True, None, None, False), "": (False, None, None, None)}
    found = audit_documents(spark.createDataFrame(list(enumerate(texts)), "n long, text string")).orderBy("n").collect()
    assert [(r.readable, r.elements, r.declared, r.has_more) for r in found] == list(texts.values())
