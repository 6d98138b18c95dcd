"""Declared schemas. Payloads are always decoded with these, never inferred."""

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# The twelve fields of one listing element, in stored order.
LISTING_FIELDS = (
    "active", "cik", "composite_figi", "currency_name", "last_updated_utc", "locale",
    "market", "name", "primary_exchange", "share_class_figi", "ticker", "type",
)
LISTING_STRING_FIELDS = tuple(f for f in LISTING_FIELDS if f != "active")

LISTING_ELEMENT = T.StructType(
    [T.StructField("active", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in LISTING_STRING_FIELDS]
)

# Only `results` is read from a listing page; other top-level keys are ignored.
LISTING_DOCUMENT = T.StructType([
    T.StructField("results", T.ArrayType(LISTING_ELEMENT)),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# One provider daily bar: prices and volume are numbers, n and t integers.
BAR_ELEMENT = T.StructType([
    T.StructField("o", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("vw", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("t", T.LongType()),
])

# Only `ticker` and `results` are read from a bar document.
BAR_DOCUMENT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("results", T.ArrayType(BAR_ELEMENT)),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

DIMENSION = LISTING_ELEMENT

SILVER_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
])
# As stored, each bar also names the document that it comes from.
STORED_SILVER = T.StructType([*SILVER_BARS.fields, T.StructField("object_key", T.StringType())])
BAR_MEASURES = ("open", "high", "low", "close", "volume", "vwap", "trade_count")

# Gold: the dimension without its two FIGI columns, then the dated bar.
GOLD_DIMENSION_COLUMNS = tuple(
    f for f in LISTING_FIELDS if f not in ("composite_figi", "share_class_figi")
)
GOLD_COLUMNS = GOLD_DIMENSION_COLUMNS + ("trade_date",) + BAR_MEASURES

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("traded_at", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.IntegerType())),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
TRADE_COLUMNS = tuple(f.name for f in TRADES.fields)

TICKER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
    T.StructField("tickerName", T.StringType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

BAR_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

BUS_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("detail_type", T.StringType()),
    T.StructField("detail", T.StringType()),
])

JOB_RUN_POLLS = T.StructType([
    T.StructField("job_run_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("poll_no", T.IntegerType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

BRONZE_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
])

# Declared schema of every raw input table, by table name.
TABLES = {
    "trades": TRADES,
    "ticker_requests": TICKER_REQUESTS,
    "listing_payloads": PAYLOADS,
    "bar_payloads": BAR_PAYLOADS,
    "bus_events": BUS_EVENTS,
    "job_run_polls": JOB_RUN_POLLS,
    "bronze_objects": BRONZE_OBJECTS,
}

# Gold bars: dimension columns less the FIGIs, then the dated bar measures.
GOLD = T.StructType(
    [f for f in LISTING_ELEMENT.fields if f.name in GOLD_DIMENSION_COLUMNS]
    + [f for f in SILVER_BARS.fields if f.name != "ticker"]
)


def conform(df, schema: T.StructType):
    """Impose a declared schema on df by column name: order, types, nullability.

    Columns are matched by name (never by position), integer columns widen to
    the declared numeric type, and a declared column df lacks is an error.
    """
    return df.to(schema)
