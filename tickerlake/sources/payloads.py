"""Decoding of landed provider payloads under declared schemas.

A landed payload is one fetch response: its HTTP status and, on success, the
JSON body. Decoding classifies each payload:

* ``http_error``: the fetch did not return HTTP 200;
* ``not_json``: status 200 but the body is NULL or not parseable JSON;
* ``bad_type``: the body parses but is not one object of the declared shape
  (a string where a number belongs, a fraction where an integer belongs, a
  non-boolean ``active``, a non-string text field, a non-object element);
* ``ok``: usable.

Per object key the payload that wins is the latest usable one with at least
one element (largest ``fetched_at``, then largest ``payload_id``). The winner
is found on a narrow catalog with a partial (map-side) aggregation, so a key
fetched very often never gathers its payloads in one task; only the winning
bodies are decoded a second time and exploded.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.json import is_json_text, nothing_after_value

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN,
    # A quoted "NaN" is a string, not a number, and JSON strings use double quotes.
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

# A listing element's text field must hold a JSON string or null, but Spark's JSON
# reader would turn a number into text. A value after one of these keys that does
# not open a string (or spell null) is a hint; whether it stands in an element is
# then decided by the page's structure.
_STRING_FIELD_NOT_STRING = (
    r'"(?:' + "|".join(schemas.LISTING_STRING_FIELDS) + r')"\s*+:\s*+(?!"|null\b)'
)


_LISTING_TYPES = T.StructType([T.StructField("results", T.ArrayType(T.StructType(
    [T.StructField(f, T.VariantType()) for f in schemas.LISTING_STRING_FIELDS])))])


def _text_field_not_text(body: Column) -> Column:
    """Whether any element of a listing page has a number, boolean, array or object as a text field."""
    results = F.from_json(body, _LISTING_TYPES, {"mode": "PERMISSIVE"})["results"]
    wrong = lambda e: reduce(or_, [~F.coalesce(F.schema_of_variant(e[f]), F.lit("VOID")).isin("STRING", "VOID")
                                   for f in schemas.LISTING_STRING_FIELDS])
    return F.when(body.rlike(_STRING_FIELD_NOT_STRING), F.coalesce(F.exists(results, wrong), F.lit(False))).otherwise(F.lit(False))


def _state(http_status: Column, body: Column, doc: Column, extra_bad: Column) -> Column:
    """The decode state. A document that decoded cleanly is ok at once; only a
    failed one is parsed a second time, to tell not_json from bad_type."""
    elements_ok = F.coalesce(
        ~F.exists(doc["results"], lambda e: e.isNull()), F.lit(True))
    decoded = doc.isNotNull() & doc[schemas.CORRUPT_COLUMN].isNull() & ~extra_bad & elements_ok
    return (
        F.when(~http_status.eqNullSafe(200), F.lit("http_error"))
        .when(decoded & nothing_after_value(body), F.lit("ok"))
        .when(~is_json_text(body), F.lit("not_json"))
        .otherwise(F.lit("bad_type"))
    )


def decode_listing(payloads: DataFrame) -> DataFrame:
    """Listing payloads with ``state`` and the decoded ``results`` array."""
    doc = F.from_json(F.col("body"), schemas.LISTING_DOCUMENT, JSON_OPTIONS)
    bad_text = _text_field_not_text(F.col("body"))
    return (payloads
            .withColumn("_doc", doc)
            .withColumn("state", _state(F.col("http_status"), F.col("body"), F.col("_doc"), bad_text))
            .withColumn("results", F.when(F.col("state") == "ok", F.col("_doc.results")))
            .drop("_doc"))


def decode_bars(payloads: DataFrame) -> DataFrame:
    """Bar payloads with ``state``, the document ``ticker`` and ``results``."""
    doc = F.from_json(F.col("body"), schemas.BAR_DOCUMENT, JSON_OPTIONS)
    return (payloads
            .withColumn("_doc", doc)
            .withColumn("state", _state(F.col("http_status"), F.col("body"), F.col("_doc"), F.lit(False)))
            .withColumn("doc_ticker", F.when(F.col("state") == "ok", F.col("_doc.ticker")))
            .withColumn("results", F.when(F.col("state") == "ok", F.col("_doc.results")))
            .drop("_doc"))


def catalog(decoded: DataFrame, *keep: str) -> DataFrame:
    """Narrow per-payload facts: key, time, state and element count (no body), and the columns to keep."""
    cols = ["payload_id", "object_key", "fetched_at", "http_status", "state", *keep]
    if "doc_ticker" in decoded.columns:
        cols.append("doc_ticker")
    if "request_id" in decoded.columns:
        cols.append("request_id")
    return decoded.select(*cols, F.coalesce(F.size("results"), F.lit(0)).alias("elements"))


def latest_usable(cat: DataFrame, order: tuple[str, ...] = ("fetched_at", "payload_id")) -> DataFrame:
    """Per object_key, the winning usable non-empty payload: the last one by `order`.

    Returns object_key, payload_id, fetched_at (and doc_ticker for bars).
    ``max`` over a struct compares its first fields first.
    """
    found = ["fetched_at", "payload_id"] + (["doc_ticker"] if "doc_ticker" in cat.columns else [])
    fields = [*order, *(f for f in found if f not in order)]
    won = (cat.where((F.col("state") == "ok") & (F.col("elements") > 0))
           .groupBy("object_key")
           .agg(F.max(F.struct(*fields)).alias("w")))
    return won.select("object_key", *[F.col(f"w.{f}").alias(f) for f in found])


def winning_bodies(payloads: DataFrame, winners: DataFrame) -> DataFrame:
    """The raw payload rows that won their key, found by payload_id."""
    return payloads.join(winners.select("payload_id"), "payload_id", "left_semi")


# DuckDB statements of the same decoding over the raw payload tables, used as
# independent checks. {table} is listing_payloads or bar_payloads.

_LISTING_ELEMENT_OK_SQL = (
    "(json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.active') IN ('BOOLEAN', 'NULL'), true) AND "
    + " AND ".join(f"coalesce(json_type(e, '$.{f}') IN ('VARCHAR', 'NULL'), true)"
                   for f in schemas.LISTING_STRING_FIELDS) + ")")

_BAR_ELEMENT_OK_SQL = (
    "(json_type(e) = 'OBJECT' AND "
    + " AND ".join(f"coalesce(json_type(e, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)"
                   for f in ("o", "h", "l", "c", "v", "vw"))
    + " AND " + " AND ".join(f"coalesce(json_type(e, '$.{f}') IN ('BIGINT', 'UBIGINT', 'NULL'), true)" for f in ("n", "t"))
    + ")")

_DECODED_SQL = """
SELECT *,
  CASE WHEN http_status <> 200 THEN 'http_error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) <> 'OBJECT'
         OR coalesce(json_type(body, '$.results') NOT IN ('ARRAY', 'NULL'), false)
         OR NOT coalesce(list_bool_and(list_transform(json_extract(body, '$.results[*]'), lambda e: {element_ok})), true)
       THEN 'bad_type' ELSE 'ok' END AS state,
  CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
       THEN len(json_extract(body, '$.results[*]')) ELSE 0 END AS elements
FROM {table}
"""

DECODED_LISTING_SQL = _DECODED_SQL.format(element_ok=_LISTING_ELEMENT_OK_SQL, table="listing_payloads")
DECODED_BARS_SQL = _DECODED_SQL.format(element_ok=_BAR_ELEMENT_OK_SQL, table="bar_payloads")

LATEST_USABLE_SQL = """
SELECT object_key, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id, max(fetched_at) AS fetched_at
FROM ({decoded}) WHERE state = 'ok' AND elements > 0 GROUP BY object_key
"""

LISTING_ELEMENTS_SQL = """
SELECT payload_id, object_key, fetched_at,
  CAST(json_extract(e, '$.active') AS BOOLEAN) AS active,
  """ + ",\n  ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in schemas.LISTING_STRING_FIELDS) + """
FROM (SELECT payload_id, object_key, fetched_at, unnest(json_extract(body, '$.results[*]')) AS e
      FROM ({decoded}) WHERE state = 'ok')
"""

BAR_ELEMENTS_SQL = """
SELECT payload_id, request_id, fetched_at, json_extract_string(body, '$.ticker') AS ticker,
  DATE '1970-01-01' + CAST(floor(CAST(json_extract(e, '$.t') AS BIGINT) / 86400000) AS INT) AS trade_date,
  CAST(json_extract(e, '$.o') AS DOUBLE) AS open, CAST(json_extract(e, '$.h') AS DOUBLE) AS high,
  CAST(json_extract(e, '$.l') AS DOUBLE) AS low, CAST(json_extract(e, '$.c') AS DOUBLE) AS close,
  CAST(json_extract(e, '$.v') AS DOUBLE) AS volume, CAST(json_extract(e, '$.vw') AS DOUBLE) AS vwap,
  CAST(json_extract(e, '$.n') AS BIGINT) AS trade_count
FROM (SELECT payload_id, request_id, fetched_at, body, unnest(json_extract(body, '$.results[*]')) AS e
      FROM ({decoded}) WHERE state = 'ok')
"""

LISTING_HISTORY_SQL = LISTING_ELEMENTS_SQL.format(decoded=DECODED_LISTING_SQL)
BAR_HISTORY_SQL = BAR_ELEMENTS_SQL.format(decoded=DECODED_BARS_SQL)

_WINNERS_LISTING_SQL = LATEST_USABLE_SQL.format(decoded=DECODED_LISTING_SQL)
_WINNERS_BARS_SQL = LATEST_USABLE_SQL.format(decoded=DECODED_BARS_SQL)

DIMENSION_SQL = ("SELECT " + ", ".join(schemas.LISTING_FIELDS) + f" FROM ({LISTING_HISTORY_SQL}) h "
                 f"WHERE h.payload_id IN (SELECT payload_id FROM ({_WINNERS_LISTING_SQL}))")

SILVER_BARS_SQL = ("SELECT ticker, trade_date, open, high, low, close, volume, vwap, trade_count "
                   f"FROM ({BAR_HISTORY_SQL}) h "
                   f"WHERE h.payload_id IN (SELECT payload_id FROM ({_WINNERS_BARS_SQL}))")

LATEST_PAYLOADS_SQL = (f"SELECT 'listing' AS kind, * FROM ({_WINNERS_LISTING_SQL}) "
                       f"UNION ALL SELECT 'bars' AS kind, * FROM ({_WINNERS_BARS_SQL})")

QUARANTINE_CORRUPT_PAYLOADS_SQL = (
    f"SELECT 'listing' AS kind, payload_id, object_key, state AS reason FROM ({DECODED_LISTING_SQL}) "
    "WHERE state IN ('not_json', 'bad_type') UNION ALL "
    f"SELECT 'bars' AS kind, payload_id, object_key, state AS reason FROM ({DECODED_BARS_SQL}) "
    "WHERE state IN ('not_json', 'bad_type')")

CLASSIFY_FETCH_RESPONSES_SQL = """
SELECT 'listing' AS kind, payload_id,
  CASE WHEN http_status <> 200 OR body IS NULL OR NOT json_valid(body) THEN 400 ELSE 200 END AS status_code,
  CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL OR NOT json_valid(body) THEN 'other_error'
       ELSE 'ok' END AS reason
FROM listing_payloads
UNION ALL
SELECT 'bars' AS kind, payload_id,
  CASE WHEN http_status <> 200 OR body IS NULL OR NOT json_valid(body) THEN 400 ELSE 200 END AS status_code,
  CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
       ELSE 'ok' END AS reason
FROM bar_payloads
"""
