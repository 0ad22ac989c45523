"""Decoding and parsing of message payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tickwright.schemas import CORRUPT_FIELD, PRICE_PAYLOAD_SCHEMA, TRADE_PAYLOAD_SCHEMA

# Strict JSON reading: quoted numbers and NaN/Infinity literals are not numbers.
_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# A decimal number as text: optional sign, digits with an optional fraction, optional
# exponent.  NaN, Infinity and words such as n/a do not match.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def decode_utf8(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def payload_text(value: Column) -> Column:
    """Message bytes as text for parsing: null unless they are valid UTF-8.

    Invalid UTF-8 is not JSON text, so it is never repaired before parsing; use
    :func:`decode_utf8` for display.
    """
    return F.try_validate_utf8(value.cast("string"))


def is_one_object(text: Column) -> Column:
    """True for exactly one JSON object, with nothing but white space around it.

    Spark's JSON reader stops after the first value.  Read as the only element of an array, text
    after the object does not go unnoticed.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"(?s)^\s*\{\s*[\"}](.*\})?\s*$") & alone, F.lit(False))


def parse_trade_payload(text: Column) -> Column:
    """Parse a trade payload by exact field name into a struct.

    The struct holds the nine known fields plus ``_corrupt_record``, which is non-null when
    the text is not a JSON object or a known field has the wrong type (a quoted number, a
    fractional timestamp).  The struct itself is null for null or empty text.
    """
    return F.from_json(text, TRADE_PAYLOAD_SCHEMA, _STRICT_JSON)


def _plain_text(value: Column) -> Column:
    """A JSON value as text: a string as is, a number in plain decimal digits, null as null."""
    text = F.try_variant_get(value, "$", "string")
    # Only a number written with an exponent is read as a double; its text may need more digits.
    exponent = text.rlike(r"^-?[0-9.]+(E-?[0-9]+)?$") & (F.schema_of_variant(value) == "DOUBLE")
    digits = text.try_cast("decimal(38, 12)").cast("string")
    return F.when(exponent, F.coalesce(F.regexp_replace(digits, r"\.?0+$", ""), text)).otherwise(text)


def parse_price_map(text: Column) -> Column:
    """Parse a price payload as a map of asset id to price text.

    Values keep their JSON text: a string as is, a bare number as its shortest decimal text,
    JSON null as null.  A key repeated in one object stays repeated, in text order.  Text
    that is not exactly one JSON object gives null: it is read as the only element of an array,
    so text after the object does not go unnoticed.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string, variant>>",
                           {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    # The one-element array binds the parsed value, so that the text is parsed once.
    alone = F.transform(F.array(elements), lambda e: F.when(F.size(e) == 1, F.get(e, F.lit(0))))
    return F.transform_values(F.get(alone, F.lit(0)), lambda _, value: _plain_text(value))


def is_json_object_text(text: Column) -> Column:
    """True when the text parses as a JSON object (any members)."""
    return parse_price_map(text).isNotNull()


def finite_number(text: Column) -> Column:
    """Price text read as a finite double: decimal text only (exponent allowed), so NaN,
    infinities, words and suffixed forms give null."""
    value = F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def decimal_number(text: Column, to_type: str = "double") -> Column:
    """Text read as a decimal number (exponent allowed); empty or other text gives null."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast(to_type))
