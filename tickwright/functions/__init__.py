"""Column functions: payload decoding and parsing, time handling and row ids.

Every function returns a native Spark expression, so plans stay inside whole-stage codegen
and no Python runs per row.
"""

from tickwright.functions.payload import decode_utf8, payload_text, is_one_object, \
    parse_trade_payload, parse_price_map, finite_number, decimal_number, is_json_object_text
from tickwright.functions.time import event_time, bucket_start, width_seconds, \
    ingest_time, load_date, snapshot_key
from tickwright.functions.ids import keyed_uuid, random_uuid

__all__ = ["decode_utf8", "payload_text", "is_one_object", "parse_trade_payload", "parse_price_map", "finite_number",
           "decimal_number", "is_json_object_text", "event_time", "bucket_start",
           "width_seconds", "ingest_time", "load_date", "snapshot_key", "keyed_uuid",
           "random_uuid"]
