"""Builders of small landed-payload tables for tests. All values are made up."""

import datetime as dt
import json

from tickerlake import schemas

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def listing_row(payload_id, elements, *, key="bronzeLayer/p0/allTickersData.json", minutes=0,
                status=200, body=None):
    text = body if body is not None else json.dumps({"results": elements, "status": "OK"})
    return (payload_id, key, BASE + dt.timedelta(minutes=minutes), status, None,
            text if status == 200 else None)


def bar_doc(ticker, bars):
    return json.dumps({"ticker": ticker, "queryCount": len(bars), "resultsCount": len(bars),
                       "adjusted": True, "results": bars, "status": "OK", "request_id": "r"})


def bar_row(payload_id, ticker, bars, *, request_id=1, minutes=0, status=200, body=None, key=None):
    text = body if body is not None else bar_doc(ticker, bars)
    return (payload_id, request_id, key or f"bronzeLayer/{ticker}userData.json",
            BASE + dt.timedelta(minutes=minutes), status, None, text if status == 200 else None)


def bar(day, close=10.0, **extra):
    """One daily bar dated `day` (yyyy-MM-dd, UTC midnight)."""
    t = int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    b = {"o": close, "h": close + 1, "l": close - 1, "c": close, "v": 100, "vw": close, "n": 5, "t": t}
    b.update(extra)
    return b


def element(ticker, **extra):
    e = {"active": True, "cik": None, "composite_figi": None, "currency_name": "usd",
         "last_updated_utc": "2024-01-01T00:00:00Z", "locale": "us", "market": "stocks",
         "name": f"{ticker} Corp", "primary_exchange": "XEXA", "share_class_figi": None,
         "ticker": ticker, "type": "CS"}
    e.update(extra)
    return e


def listing_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def bar_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_PAYLOADS)
