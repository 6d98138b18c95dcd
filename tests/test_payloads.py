"""Payload decoding edges: corrupt documents, empty pages and the winning payload."""

import datetime as dt

from tests.payload_builders import bar, bar_frame, bar_row, element, listing_frame, listing_row
from tickerlake.operators import bars as B
from tickerlake.operators import listing as L
from tickerlake.operators import payloads as PR
from tickerlake.sources import payloads as P


def _states(decoded):
    return {r.payload_id: r.state for r in decoded.select("payload_id", "state").collect()}


def test_bar_document_states(spark):
    rows = [
        bar_row(1, "A", [bar("2024-01-02")]),
        bar_row(2, "A", [], body='{"ticker": "A", "results": [{"c": "1.5"}]}'),
        bar_row(3, "A", [], body='{"ticker": "A", "results": [{"n": 2.5}]}'),
        bar_row(4, "A", [], body='{"ticker": "A", "results": [{"o": 1'),
        bar_row(5, "A", [], body='[{"ticker": "A"}]'),
        bar_row(6, "A", [], body='{"ticker": "A", "results": [{"o": "NaN"}]}'),
        bar_row(7, "A", [], body='{"ticker": "A", "results": [{"o": 10, "v": 100}], "extra": {"x": "y"}}'),
        bar_row(8, "A", [], status=502),
        bar_row(9, "A", [], body='{"ticker": "A"}'),
        bar_row(10, "A", [], body='{"ticker": "A", "results": [null]}'),
    ]
    # Bodies above are made up, several corrupt on purpose.
    states = _states(P.decode_bars(bar_frame(spark, rows)))
    assert states == {1: "ok", 2: "bad_type", 3: "bad_type", 4: "not_json", 5: "bad_type", 6: "bad_type",
                      7: "ok", 8: "http_error", 9: "ok", 10: "bad_type"}


def test_listing_string_fields_must_be_strings(spark):
    rows = [
        listing_row(1, [element("A")]),
        listing_row(2, [], body='{"results": [{"ticker": "A", "cik": 320193}]}'),
        listing_row(3, [], body='{"results": [{"ticker": "A", "active": "yes"}]}'),
        listing_row(4, [], body='{"results": [{"ticker": "A", "cik" : null, "name":"x"}]}'),
        listing_row(5, [], body='{"results": [{"ticker": "A", "name": "says \\"cik\\": 5"}]}'),
    ]
    # Bodies above are made up, two corrupt on purpose.
    states = _states(P.decode_listing(listing_frame(spark, rows)))
    assert states == {1: "ok", 2: "bad_type", 3: "bad_type", 4: "ok", 5: "ok"}


def test_latest_usable_nonempty_page_wins(spark):
    rows = [
        listing_row(1, [element("OLD")], minutes=0),
        listing_row(2, [element("NEW"), element("NEW")], minutes=10),
        listing_row(3, [], minutes=20),                        # empty never replaces
        listing_row(4, None, minutes=30, status=500),
        listing_row(5, [], minutes=40, body='{"results": [{"active": "no"}]}'),  # corrupt on purpose
        listing_row(6, [element("TIE")], minutes=10),          # same time, larger id wins
    ]
    dim = L.refresh_ticker_listing(listing_frame(spark, rows))
    assert sorted(r.ticker for r in dim.collect()) == ["TIE"]
    rows[5] = listing_row(0, [element("TIE")], minutes=10)
    dim = L.refresh_ticker_listing(listing_frame(spark, rows))
    assert sorted(r.ticker for r in dim.collect()) == ["NEW", "NEW"]


def test_gold_join_is_exact_and_multiplies(spark):
    dim = L.refresh_ticker_listing(listing_frame(spark, [listing_row(
        1, [element("AAA"), element("AAA", name="Second"), element("BBB"), element(None)])]))
    silver = B.load_bars_silver(bar_frame(spark, [
        bar_row(1, "AAA", [bar("2024-01-02"), bar("2024-01-02")]),
        bar_row(2, "aaa", [bar("2024-01-02")]),
        bar_row(3, "AAA ", [bar("2024-01-02")]),
        bar_row(4, None, [bar("2024-01-02")], key="bronzeLayer/nulluserData.json"),
    ]))
    gold = B.gold_bars(dim, silver)
    assert gold.count() == 4
    assert {r.name for r in gold.collect()} == {"AAA Corp", "Second"}


def test_trade_date_is_utc_day_of_t(spark):
    t = int(dt.datetime(2024, 1, 2, 23, 59, tzinfo=dt.timezone.utc).timestamp() * 1000)
    silver = B.load_bars_silver(bar_frame(spark, [bar_row(1, "A", [{"c": 1, "t": t}, {"c": 2}])]))
    got = sorted(((r.close, r.trade_date) for r in silver.collect()), key=lambda x: x[0])
    assert got == [(1.0, dt.date(2024, 1, 2)), (2.0, None)]


def test_classify_ignores_types(spark):
    bars = bar_frame(spark, [bar_row(1, "A", [], body='{"results": [{"c": "x"}]}'),  # corrupt on purpose
                             bar_row(2, "A", [], body="{oops")])
    listing = listing_frame(spark, [listing_row(3, [], body="{oops")])
    got = {(r.kind, r.payload_id): (r.status_code, r.reason)
           for r in PR.classify_fetch_responses(listing, bars).collect()}
    assert got == {("bars", 1): (200, "ok"), ("bars", 2): (400, "bad_json"),
                   ("listing", 3): (400, "other_error")}


def test_strict_json_edges(spark):
    rows = [
        bar_row(1, "A", [], body='{"ticker": "A", "results": [{"c": 1}]} trailing text'),
        bar_row(2, "A", [], body='{"ticker": "A", "results": [{"c": 1}]}{"ticker": "B"}'),
        bar_row(3, "A", [], body="{'ticker': 'A', 'results': [{'c': 1}]}"),
        bar_row(4, "A", [], body='{"ticker": "A", "ticker": "A", "results": [{"c": 1}]}'),
        bar_row(5, "A", [], body='  {"ticker": "A", "results": [{"c": 1}]}\n'),
    ]
    # Bodies above are made up; the first three are not JSON on purpose.
    states = _states(P.decode_bars(bar_frame(spark, rows)))
    assert states == {1: "not_json", 2: "not_json", 3: "not_json", 4: "ok", 5: "ok"}


def test_event_detail_must_be_one_json_object(spark):
    import datetime as dt
    from tickerlake.operators import events as E
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up events with broken details on purpose.
    rows = [(1, t, "s", "d", '{"s3_key": "k", "state": 5}'), (2, t, "s", "d", '{"s3_key": "k"} junk'),
            (3, t, "s", "d", '["k"]'), (4, t, "s", "d", None), (5, t, "s", "d", '{"s3_key": ""}'),
            (6, t, "s", "d", '{"s3_key": "a", "s3_key": "b"}')]
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp, source string, detail_type string, detail string")
    got = {r.event_id: (r.detail_ok, r.s3_key, r.state) for r in E.decode_event_details(df).collect()}
    assert got == {1: (True, "k", None), 2: (False, None, None), 3: (False, None, None),
                   4: (False, None, None), 5: (True, "", None), 6: (True, "b", None)}
