"""Typed field extraction from JSON text held in a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: Spark's reader would otherwise accept single-quoted strings and
# unquoted NaN/Infinity, which JSON does not allow.
STRICT_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def is_json_text(text: Column | str) -> Column:
    """True when the text is exactly one valid JSON value (NULL gives false).

    The text is read as the only element of a JSON array: text that is not
    JSON, or holds more than one value, or has anything after its value,
    does not give an array of exactly one element. Repeated object keys are
    valid JSON and pass.
    """
    c = F.col(text) if isinstance(text, str) else text
    values = F.from_json(_wrapped(c), T.ArrayType(T.StringType()), STRICT_JSON_OPTIONS)
    return F.coalesce(F.size(values) == 1, F.lit(False)) & nothing_after_value(c)


def nothing_after_value(text: Column) -> Column:
    """For text whose first JSON value already parsed: no second value or junk follows.

    Tokenizer passes that build nothing, cheaper than a second decode. The text
    alone must give an array of one value, and with a value after it one of two:
    a stray closing bracket would end the array before that value.
    """
    followed = F.concat(F.lit("["), text, F.lit(",0]"))
    return F.coalesce((F.json_array_length(_wrapped(text)) == 1) & (F.json_array_length(followed) == 2), F.lit(False))


def is_json_object_text(text: Column | str) -> Column:
    """True when the text is exactly one valid JSON value and that value is an object."""
    c = F.col(text) if isinstance(text, str) else text
    return is_json_text(c) & F.coalesce(F.ltrim(c, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def string_fields(text: Column | str, names: tuple[str, ...] | list[str]) -> dict[str, Column]:
    """Top-level fields of a JSON object text that hold JSON strings.

    Each field is read as a VARIANT, so its JSON type is known: a string gives
    its value (an empty string stays empty); an absent key, null, a number, a
    boolean, an array or an object gives NULL. A repeated key gives its last
    value. The caller checks that the text is one JSON object.
    """
    c = F.col(text) if isinstance(text, str) else text
    schema = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    parsed = F.from_json(c, schema, STRICT_JSON_OPTIONS)
    return {n: F.when(F.schema_of_variant(parsed[n]) == "STRING", F.variant_get(parsed[n], "$", "string"))
            for n in names}

