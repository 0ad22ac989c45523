"""Trades from messages that the feed's rules reject but whose meaning is plain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tickwright.functions.payload import is_one_object, payload_text
from tickwright.functions.time import event_time
from tickwright.schemas import TRADE_TEXT_FIELDS

NUMBER_FIELDS = ["price", "volume", "priceUsd", "price_usd"]
#: A JSON number, and a whole one, as the entire text.
NUMBER, INTEGER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$", r"^-?(0|[1-9][0-9]*)$"


def _is(name: str, *kinds: str) -> Column:
    """Whether a field has one of these JSON types; ``VOID`` stands for null and for no such field."""
    kind = F.coalesce(F.schema_of_variant(F.col(name)), F.lit("VOID"))
    return reduce(lambda a, b: a | b, [kind.startswith(k) for k in kinds])


def repair_trades(rejected: DataFrame) -> DataFrame:
    """Add typed trade fields and ``mended`` to rejected messages: what had to be mended, else null.

    A number sent as text takes the number that the text is (``numbers``), and a trade without a
    time happened when it was received (``time``); ``both`` if a message had both faults.  Messages with
    any other fault, or without base or price, are not mended.
    """
    keep = rejected.columns
    fields = ", ".join(f"{name} VARIANT" for name in [*TRADE_TEXT_FIELDS, *NUMBER_FIELDS, "timestamp"])
    text = payload_text(F.col("value"))
    parsed = F.from_json(F.when(is_one_object(text), text), fields,
                         {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    rows = rejected.select(*keep, F.inline_outer(F.array(parsed)))

    def as_text(name):
        return F.try_variant_get(F.col(name), "$", "string")

    quoted = {name: _is(name, "STRING") & as_text(name).rlike(NUMBER) for name in NUMBER_FIELDS}
    quoted["timestamp"] = _is("timestamp", "STRING") & as_text("timestamp").rlike(INTEGER)
    sound = [_is(name, "STRING", "VOID") for name in TRADE_TEXT_FIELDS]
    sound += [_is(name, "BIGINT", "DOUBLE", "DECIMAL", "VOID") | quoted[name] for name in NUMBER_FIELDS]
    time = event_time(as_text("timestamp").try_cast("long"))
    no_time = _is("timestamp", "VOID")
    sound.append(no_time | ((_is("timestamp", "BIGINT") | quoted["timestamp"]) & time.isNotNull()))
    numbers = reduce(lambda a, b: a | b, quoted.values())
    value = {name: as_text(name).try_cast("double") for name in NUMBER_FIELDS}
    mended = (F.when(numbers & no_time, "both").when(numbers, "numbers").when(no_time, "time"))
    whole = reduce(lambda a, b: a & b, sound) & as_text("base").isNotNull() & value["price"].isNotNull()
    return rows.select(
        *keep, *[as_text(name).alias(name) for name in TRADE_TEXT_FIELDS], value["price"].alias("price"),
        value["volume"].alias("volume"), F.coalesce(time, F.col("received_at")).alias("trade_time"),
        F.coalesce(value["priceUsd"], value["price_usd"]).alias("price_usd"),
        F.when(whole & is_one_object(text), mended).alias("mended"))
