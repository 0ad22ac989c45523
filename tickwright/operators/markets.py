"""Daily market collection and snapshots.

Responses of the per-asset market requests are split into kept and failed ones, flattened
into one row per market and written as the next day's CSV snapshot.  Stored snapshots are
bound by position into typed history rows: five text fields and three 32-bit measures, a row
id and the load date.  A snapshot day holding any line of other than eight fields is
rejected as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tickwright.functions.ids import keyed_uuid, random_uuid
from tickwright.functions.payload import DECIMAL_PATTERN, _STRICT_JSON, is_one_object
from tickwright.functions.time import snapshot_key
from tickwright.schemas import CORRUPT_FIELD, MARKET_FIELDS, MARKET_MEASURE_FIELDS, \
    MARKET_RESPONSE_MEMBERS, MARKET_RESPONSE_SCHEMA, MARKET_TEXT_FIELDS
from tickwright.sources.snapshots import SNAPSHOT_TEXT_DDL, snapshot_day_of_file

_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                "escape": '"'}


# ---------------------------------------------------------------- responses


def parse_responses(responses: DataFrame) -> DataFrame:
    """Identical repeated responses once, with ``ok`` and the parsed ``data`` array.

    ``ok`` is true for status 200 with a body that is a JSON object holding a data array.
    """
    distinct = responses.dropDuplicates()
    parsed = F.from_json(F.col("body"), MARKET_RESPONSE_SCHEMA, _STRICT_JSON)
    p = F.col("_p")
    has_data = p.isNotNull() & p[CORRUPT_FIELD].isNull() & p["data"].isNotNull() & is_one_object(F.col("body"))
    return (distinct.withColumn("_p", parsed)
            .withColumn("ok", F.coalesce((F.col("status") == 200) & has_data, F.lit(False)))
            .withColumn("data", F.when(F.col("ok"), p["data"]))
            .drop("_p"))


def split_responses(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, failed): the null-safe split of parsed responses on ``ok``."""
    return parsed.where(F.col("ok")), parsed.where(~F.col("ok"))


def failure_report(failed: DataFrame) -> DataFrame:
    """Count of failed responses by status."""
    return failed.groupBy("status").agg(F.count(F.lit(1)).alias("failures"))


def flatten_market_responses(kept: DataFrame) -> DataFrame:
    """One row per element of each kept response's data array, in array order.

    Members are renamed to the snapshot column names and stay text; a missing member or a
    JSON null gives null.
    """
    keep = [c for c in kept.columns if c not in ("data", "body", "ok")]
    exploded = kept.select(*keep, F.posexplode("data").alias("pos", "_m"))
    return exploded.select(*keep, "pos", *[F.col("_m")[m].alias(name) for m, name in
                                           zip(MARKET_RESPONSE_MEMBERS, MARKET_FIELDS)])


def union_market_batches(dfs: list[DataFrame]) -> DataFrame:
    """Stack per-asset frames by column name, keep duplicates, fill missing columns."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def collection_rows(responses: DataFrame, collection_day: Column) -> tuple[DataFrame, DataFrame]:
    """(rows, failed) of one collection day: snapshot rows keyed for the next day."""
    day = responses.where(F.to_date("fetched_at") == collection_day)
    kept, failed = split_responses(parse_responses(day))
    rows = flatten_market_responses(kept).withColumn(
        "file_key", snapshot_key(collection_day, day_offset=1))
    return rows, failed


# ---------------------------------------------------------------- snapshots


def measure(text: Column) -> Column:
    """A snapshot measure: decimal text (exponent allowed) rounded to a 32-bit float."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("float"))


def conform_markets(df: DataFrame) -> DataFrame:
    """Rename and type eight columns by position; any other column count is an error."""
    if len(df.columns) != len(MARKET_FIELDS):
        raise ValueError(f"expected {len(MARKET_FIELDS)} columns, got {len(df.columns)}")
    named = df.toDF(*MARKET_FIELDS)
    return named.select(*MARKET_TEXT_FIELDS,
                        *[measure(F.col(m).cast("string")).alias(m)
                          for m in MARKET_MEASURE_FIELDS])


def narrow_measures(df: DataFrame) -> DataFrame:
    """Narrow the three market measures to 32-bit floats."""
    return df.select(*[F.col(c).cast("float").alias(c) if c in MARKET_MEASURE_FIELDS
                       else F.col(c) for c in df.columns])


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Classify and split every stored snapshot line.

    Adds ``day`` (the snapshot date of the file), ``text`` (the line without a trailing
    carriage return), ``is_header`` (line 1), ``is_blank``, ``is_data``, the eight fields as
    text (double quotes removed, commas inside quotes kept) and ``wrong_width``.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    out = (lines.withColumn("day", snapshot_day_of_file(F.col("file_name")))
           .withColumn("text", text)
           .withColumn("is_header", F.col("line_no") == 1)
           .withColumn("is_blank", F.trim(F.col("text")) == "")
           .withColumn("is_data", ~F.col("is_header") & ~F.col("is_blank")))
    parsed = F.from_csv(F.col("text"), SNAPSHOT_TEXT_DDL, _CSV_OPTIONS)
    return (out.withColumn("_f", F.when(F.col("is_data"), parsed))
            .select(*out.columns, *[F.col("_f")[n].alias(n) for n in MARKET_FIELDS],
                    F.coalesce(F.col("_f")[CORRUPT_FIELD].isNotNull(), F.lit(False))
                    .alias("wrong_width")))


def rejected_days(parsed_lines: DataFrame) -> DataFrame:
    """Snapshot days holding a data line of other than eight fields."""
    return parsed_lines.where(F.col("is_data") & F.col("wrong_width")).select("day").distinct()


def history_rows(parsed_lines: DataFrame, keyed_ids: bool = True) -> DataFrame:
    """History rows of every day that is not rejected.

    Columns: the eight snapshot fields (measures as 32-bit floats), ``uuid`` and
    ``timestamp`` (the snapshot day at 00:00 UTC), plus ``day``.  ``keyed_ids`` derives the
    uuid from the file name and line number, so a replay gives the same ids.
    """
    data = parsed_lines.where(F.col("is_data"))
    good = data.join(rejected_days(parsed_lines), "day", "left_anti")
    uid = (keyed_uuid("market", "file_name", "line_no") if keyed_ids else random_uuid())
    return good.select(*MARKET_TEXT_FIELDS,
                       *[measure(F.col(m)).alias(m) for m in MARKET_MEASURE_FIELDS],
                       uid.alias("uuid"),
                       F.to_timestamp(F.col("day")).alias("timestamp"),
                       "day")


def snapshot_rows(lines: DataFrame) -> DataFrame:
    """History rows of all stored snapshot days, measures widened to double for analysis."""
    rows = history_rows(parse_snapshot_lines(lines))
    return rows.select(*MARKET_TEXT_FIELDS,
                       *[F.col(m).cast("double").alias(m) for m in MARKET_MEASURE_FIELDS],
                       "day")


def file_checks(parsed_lines: DataFrame) -> DataFrame:
    """Per stored file: data, blank, wrong-width and bad-measure line counts."""
    bad_measure = F.col("is_data") & ~F.col("wrong_width") & (
        reduce(lambda a, b: a | b, [F.col(m).isNull() | ~F.col(m).rlike(DECIMAL_PATTERN)
                                    for m in MARKET_MEASURE_FIELDS]))
    per_file = parsed_lines.groupBy("file_name", "day").agg(
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(~F.col("is_header") & F.col("is_blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("is_data") & F.col("wrong_width"), 1)).alias("wrong_width"),
        F.count(F.when(bad_measure, 1)).alias("bad_measure"))
    day_flag = per_file.groupBy("day").agg((F.max("wrong_width") > 0).alias("day_rejected"))
    return (per_file.join(day_flag, "day")
            .select("file_name", F.col("day").alias("snapshot_day"), "data_lines",
                    "blank_lines", "wrong_width", "bad_measure", "day_rejected"))
