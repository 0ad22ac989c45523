"""Schemas of the raw feeds and of the typed tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw topic envelope: Kafka's own columns, with the broker time named received_at.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Name of the field that receives the raw text of a payload that does not parse cleanly.
CORRUPT_FIELD = "_corrupt_record"

# Text fields of a trade payload.  They are read as VARIANT so that their JSON type can be
# checked: a number or an object where text belongs makes the message invalid.
TRADE_TEXT_FIELDS = ["exchange", "base", "quote", "direction"]

# A trade payload, by exact field name.  The feed sends the USD price as priceUsd or
# price_usd; the event time is integer epoch milliseconds.
TRADE_PAYLOAD_SCHEMA = T.StructType([
    *[T.StructField(name, T.VariantType()) for name in TRADE_TEXT_FIELDS],
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("priceUsd", T.DoubleType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# A price payload: asset id -> price, values kept as text.
PRICE_PAYLOAD_SCHEMA = T.MapType(T.StringType(), T.StringType())

# The eight positional fields of a market snapshot line.
MARKET_TEXT_FIELDS = ["exchange", "base", "quote", "base_symbol", "quote_symbol"]
MARKET_MEASURE_FIELDS = ["volume_usd_24_hr", "price_usd", "volume_percent"]
MARKET_FIELDS = MARKET_TEXT_FIELDS + MARKET_MEASURE_FIELDS

# Members of one element of a market response's data array, by exact name, in the order
# of the snapshot columns above.
MARKET_RESPONSE_MEMBERS = ["exchange", "base", "quote", "baseSymbol", "quoteSymbol",
                           "volumeUsd24Hr", "priceUsd", "volumePercent"]

MARKET_RESPONSE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(m, T.StringType()) for m in MARKET_RESPONSE_MEMBERS]))),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# The market history table: text fields, 32-bit measures, a row id and the load date.
MARKET_HISTORY_COLUMNS = MARKET_FIELDS + ["uuid", "timestamp"]

TRADE_COLUMNS = ["exchange", "base", "quote", "direction", "price", "volume",
                 "timestamp", "price_usd"]
