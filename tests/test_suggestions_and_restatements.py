"""Suggested tickers, restated bars and listings as of a day, on small made-up tables."""

import datetime as dt
import random

from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row
from tickerlake.operators import point_in_time, series, suggestions


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force_at_distance_two(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("ABé", k=rng.randrange(5)))
    listed, names = {word() for _ in range(12)}, [word() for _ in range(60)] + [None]
    requests = spark.createDataFrame([(n,) for n in names], "tickerName string")
    found = suggestions.suggest_tickers(requests, spark.createDataFrame([(t,) for t in listed] * 2, "ticker string"), 2).collect()
    expected = set()
    for name in {n for n in names if n} - listed:
        near = {t: distance(name, t) for t in listed if t}
        expected |= {(name, t, d, names.count(name)) for t, d in near.items() if d == min(near.values()) and d <= 2}
    assert expected and sorted(map(tuple, found)) == sorted(expected)


def test_full_width_padded_and_small_names_fold(spark):
    requests = spark.createDataFrame([("　ａｂ.b\t",), ("x" * 5000,), (" ",)], "tickerName string")
    found = suggestions.suggest_tickers(requests, spark.createDataFrame([("AB.B",), ("",), (None,)], "ticker string")).collect()
    assert [(r.ticker, r.distance, r.requests) for r in found] == [("AB.B", 0, 1)]


def test_restatements_skip_documents_without_the_date(spark):
    rows = [bar_row(1, "A", [bar("2024-01-02"), bar("2024-01-03")]), bar_row(2, "A", [bar("2024-01-03")], minutes=1),
            bar_row(3, "A", [bar("2024-01-02", 9.0), bar("2024-01-02", 5.0)], minutes=2), bar_row(4, "A", [bar("2024-01-02", 5)], minutes=3),
            bar_row(5, "A", [bar("2024-01-03", vw=None)], minutes=4)]
    found = {(r.payload_id, r.previous_payload_id, r.previous_close, r.close) for r in series.bar_restatements(bar_frame(spark, rows)).collect()}
    assert found == {(3, 1, 10.0, 5.0), (5, 2, 10.0, 10.0)}


def test_later_pages_leave_earlier_days_alone(spark):
    day = 24 * 60
    pages = [listing_row(1, [element("A", name="old")]), listing_row(2, [element("A", name="new")] * 2, minutes=40 * day),
             listing_row(3, [element("B")], minutes=80 * day), listing_row(4, [], minutes=90 * day)]
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 9), dt.date(2024, 2, 10), dt.date(2024, 3, 20), dt.date(2024, 3, 21)]
    bars = [bar_row(1, t, [bar(str(d)) for d in days]) for t in "A"] + [bar_row(2, "B", [bar(str(days[-1]))])]
    found = point_in_time.point_in_time_gold(series.merged_bar_history(bar_frame(spark, bars)), listing_frame(spark, pages)).collect()
    assert sorted((r.ticker, r.trade_date, r.name) for r in found) == [
        ("A", days[1], "old"), ("A", days[2], "old"), ("A", days[3], "new"), ("A", days[3], "new"), ("A", days[4], "new"), ("A", days[4], "new"),
        ("B", days[5], "B Corp")]
