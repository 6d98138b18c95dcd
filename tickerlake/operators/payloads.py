"""Reports over landed fetch responses of both kinds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.json import STRICT_JSON_OPTIONS, is_json_object_text, is_json_text
from tickerlake.sources import payloads as P


def classify_fetch_responses(listing_payloads: DataFrame, bar_payloads: DataFrame) -> DataFrame:
    """The status code and reason a fetch handler reports for each response.

    Only parseability counts here, not the types inside the JSON.
    """
    def classify(df: DataFrame, kind: str, unparsed_reason: str) -> DataFrame:
        parsed = is_json_text(F.col("body"))
        reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
                  .when(~parsed, F.lit(unparsed_reason))
                  .otherwise(F.lit("ok")))
        return df.select(F.lit(kind).alias("kind"), "payload_id",
                         F.when(reason == "ok", F.lit(200)).otherwise(F.lit(400)).alias("status_code"),
                         reason.alias("reason"))

    return (classify(listing_payloads, "listing", "other_error")
            .unionByName(classify(bar_payloads, "bars", "bad_json")))


def latest_payloads(listing_payloads: DataFrame, bar_payloads: DataFrame) -> DataFrame:
    """Per kind and bronze key: the usable non-empty payload a reload applies."""
    def winners(decoded: DataFrame, kind: str) -> DataFrame:
        return (P.latest_usable(P.catalog(decoded))
                .select(F.lit(kind).alias("kind"), "object_key", "payload_id", "fetched_at"))

    return (winners(P.decode_listing(listing_payloads), "listing")
            .unionByName(winners(P.decode_bars(bar_payloads), "bars")))


def quarantine_corrupt_payloads(listing_payloads: DataFrame, bar_payloads: DataFrame) -> DataFrame:
    """HTTP 200 payloads that cannot be decoded, with not_json or bad_type."""
    def corrupt(decoded: DataFrame, kind: str) -> DataFrame:
        return (decoded.where(F.col("state").isin("not_json", "bad_type"))
                .select(F.lit(kind).alias("kind"), "payload_id", "object_key",
                        F.col("state").alias("reason")))

    return (corrupt(P.decode_listing(listing_payloads), "listing")
            .unionByName(corrupt(P.decode_bars(bar_payloads), "bars")))


def quarantined_payloads(decoded: DataFrame, kind: str) -> DataFrame:
    """Corrupt payloads whole (body included), for a quarantine table."""
    return (decoded.where(F.col("state").isin("not_json", "bad_type"))
            .select(F.lit(kind).alias("kind"), "payload_id", "object_key", "fetched_at",
                    "http_status", F.col("state").alias("reason"), "body"))


def audit_documents(documents: DataFrame) -> DataFrame:
    """Adds to documents read whole (column text) whether they are readable and complete.

    readable: the text is exactly one JSON object. elements is the length of its results and declared its count,
    NULL where these aren't an array and an integer. has_more: the provider linked a further page. What
    the results hold doesn't matter here.
    """
    doc = F.from_json("text", "results variant, count variant, next_url variant", STRICT_JSON_OPTIONS)
    parsed = documents.withColumn("readable", is_json_object_text(F.col("text"))).withColumn("_doc", doc)
    field = lambda name, kind: F.try_variant_get(F.col("_doc")[name], "$", kind)
    of_type = lambda name, kind: F.schema_of_variant(F.col("_doc")[name]) == kind
    elements = field("results", "array<variant>")
    return (parsed
            .withColumn("elements", F.when(F.col("readable") & elements.isNotNull(), F.size(elements)).cast("long"))
            .withColumn("declared", F.when(F.col("readable") & of_type("count", "BIGINT"), field("count", "bigint")))
            .withColumn("has_more", F.when(F.col("readable"), F.coalesce(
                of_type("next_url", "STRING") & (field("next_url", "string") != ""), F.lit(False))))
            .drop("_doc"))
