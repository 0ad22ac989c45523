"""Trade feed: parsing, validation and de-duplication of raw trade messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickwright.functions.payload import decode_utf8, is_one_object, parse_trade_payload, \
    payload_text
from tickwright.functions.time import event_time
from tickwright.schemas import CORRUPT_FIELD, TRADE_TEXT_FIELDS

MESSAGE_KEY = ["partition", "offset"]


def decode_payload(messages: DataFrame) -> DataFrame:
    """Add ``value_text``: the message bytes as UTF-8 text (invalid bytes become U+FFFD)."""
    return messages.withColumn("value_text", decode_utf8(F.col("value")))


def _flatten_payload(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each payload once and expose its fields as columns.

    The payload is parsed from its text only when that text is valid UTF-8.  The parsed
    struct goes through a one-element ``inline``: filters on the fields then stay above the
    generator, so the optimizer cannot copy the JSON parse into each filter condition and
    the payload is parsed exactly once per row.
    """
    text = messages.select(*keep, payload_text(F.col("value")).alias("_t"))
    parsed = text.select(*keep, is_one_object(F.col("_t")).alias("_whole"),
                         parse_trade_payload(F.col("_t")).alias("_p"))
    # The end-of-object flag travels inside the generated struct too, so no validity
    # filter can be pushed below the generator (or below a spread of the raw rows).
    return parsed.select(*keep, F.inline(F.array(F.struct("_p.*", "_whole"))))


def _text_fields_are_text() -> Column:
    """Every text field present is a JSON string or JSON null (absent fields pass)."""
    checks = [F.coalesce(F.schema_of_variant(F.col(name)).isin("STRING", "VOID"), F.lit(True))
              for name in TRADE_TEXT_FIELDS]
    out = checks[0]
    for check in checks[1:]:
        out = out & check
    return out


def _text(name: str) -> Column:
    """A text field's string value; JSON null gives null."""
    return F.try_variant_get(F.col(name), "$", "string")


def parse_trades(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Parse every trade message into typed columns and an ``is_valid`` flag.

    One row per input row.  A message is valid when it parses as a JSON object whose known
    fields have their types (text, numbers, integer event time) and whose event time is
    present.  Invalid messages keep null trade fields.  ``timestamp`` is the event time as a
    UTC timestamp and ``price_usd`` takes ``priceUsd``, else ``price_usd``.
    """
    keep = [c for c in messages.columns if keep_value or c != "value"]
    if "value" not in keep:
        keep_in = keep + ["value"]
    else:
        keep_in = keep
    flat = _flatten_payload(messages.select(*keep_in), keep)
    valid = (F.col(CORRUPT_FIELD).isNull() & F.col("timestamp").isNotNull()
             & _text_fields_are_text() & F.col("_whole"))

    def field(name):
        return F.when(valid, F.col(name))

    return flat.select(*keep,
                       valid.alias("is_valid"),
                       *[F.when(valid, _text(name)).alias(name) for name in TRADE_TEXT_FIELDS],
                       field("price").alias("price"),
                       field("volume").alias("volume"),
                       event_time(field("timestamp")).alias("timestamp"),
                       F.coalesce(field("priceUsd"), field("price_usd")).alias("price_usd"))


def parse_trades_preview(messages: DataFrame) -> DataFrame:
    """Parse every delivered record, keeping a row of nulls for a record that does not parse.

    Unlike :func:`parse_trades` a record without event time still shows its other fields.
    """
    flat = _flatten_payload(messages.select("value"), [])
    clean = F.col(CORRUPT_FIELD).isNull() & _text_fields_are_text() & F.col("_whole")

    def field(name):
        return F.when(clean, F.col(name))

    return flat.select(*[F.when(clean, _text(name)).alias(name) for name in TRADE_TEXT_FIELDS],
                       field("price").alias("price"), field("volume").alias("volume"),
                       event_time(field("timestamp")).alias("timestamp"),
                       F.coalesce(field("priceUsd"), field("price_usd")).alias("price_usd"))


def valid_trades(messages: DataFrame, columns: list[str] | None = None,
                 dedupe: bool = True) -> DataFrame:
    """Valid trades, one row per distinct (partition, offset).

    Columns are ``partition, offset`` plus the requested columns (default all trade
    columns and ``received_at``) and ``trade_time`` (the event time); ``received_at`` is
    read only when requested, so scans and shuffles carry no unused column.  Parsing and projection run before
    the de-duplication shuffle so that only the needed columns cross the network;
    re-delivered copies are identical, so keeping any one of them is exact, and the
    de-duplication is a distinct over the projected rows: a hash aggregation that reuses
    an existing partitioning on the message key.
    """
    wanted = columns or ["received_at", "exchange", "base", "quote", "direction", "price",
                         "volume", "timestamp", "price_usd"]
    keep = ["partition", "offset"] + (["received_at"] if "received_at" in wanted else [])
    trades = parse_trades(messages.select(*keep, "value")).where(F.col("is_valid"))
    cols = keep + [c for c in wanted if c not in ("trade_time", "received_at")]
    if "timestamp" not in cols:
        cols.append("timestamp")
    out = trades.select(*cols).withColumn("trade_time", F.col("timestamp"))
    if "timestamp" not in wanted:
        out = out.drop("timestamp")
    return out.distinct() if dedupe else out


def with_notional(trades: DataFrame, name: str = "notional") -> DataFrame:
    """Add the USD value of each trade: volume times USD price, null if either is null."""
    return trades.withColumn(name, F.col("volume") * F.col("price_usd"))


def select_exchange(trades: DataFrame, exchange: str | None) -> DataFrame:
    """Limit trades to one exchange (exact text); ``None`` keeps all."""
    return trades if exchange is None else trades.where(F.col("exchange") == F.lit(exchange))


def select_asset(df: DataFrame, asset: str | None, column: str = "base") -> DataFrame:
    """Limit rows to one asset (exact text); ``None`` keeps all."""
    return df if asset is None else df.where(F.col(column) == F.lit(asset))
