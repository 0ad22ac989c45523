"""Jobs over the daily market collection and the stored snapshots."""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwright.operators import market_analytics as ma
from tickwright.operators.markets import collection_rows, failure_report, file_checks, \
    history_rows, parse_responses, parse_snapshot_lines, snapshot_rows
from tickwright.plans.params import date_param, latest
from tickwright.schemas import MARKET_FIELDS, MARKET_HISTORY_COLUMNS
from tickwright.session import run_folder, use_utc, work_root
from tickwright.sinks.replaceable import ReplaceableTable
from tickwright.sinks.tables import append_table, write_snapshot_csv
from tickwright.sources import tables
from tickwright.sources.snapshots import snapshot_day_of_file, snapshot_folder_name

log = logging.getLogger(__name__)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return snapshot_rows(tables.market_csv_lines(spark, root))


def _day_text(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.strftime("%Y-%m-%d")
    return str(value)


def _latest_value(df: DataFrame, column) -> str:
    """The largest value of a small derived column, read on the Spark driver as text."""
    value = df.select(F.max(column)).first()[0]
    if value is None:
        raise ValueError("no rows to choose a default day from")
    return _day_text(value)


# ---------------------------------------------------------------- loading


class SnapshotRejected(ValueError):
    """Raised when a snapshot day holds a line of other than eight fields."""


def load_snapshot_day(spark: SparkSession, lines: DataFrame, day: str, history: str) -> DataFrame:
    """Append one snapshot day to the market history table and return the appended rows.

    Lines of the files in the folder ``<day>_markets.csv`` are bound by position to the eight
    fields with an explicit text schema; line 1 of each file (the header) and blank lines
    are skipped.  A day holding a line of other than eight fields raises
    :class:`SnapshotRejected` before anything is written.  The history is partitioned by
    ``day``; a rerun appends the day again.
    """
    prefix = snapshot_folder_name(day) + "/"
    parsed = parse_snapshot_lines(lines.where(F.col("file_name").startswith(prefix)))
    bad = parsed.where(F.col("is_data") & F.col("wrong_width")).limit(1).count()
    if bad:
        raise SnapshotRejected(f"snapshot {day}: a line does not have {len(MARKET_FIELDS)} fields")
    load_id = uuid.uuid4().hex
    rows = history_rows(parsed, keyed_ids=False).withColumn("load_id", F.lit(load_id))
    append_table(rows, history, ["day"])
    return (spark.read.parquet(history).where((F.col("day") == F.lit(day).cast("date"))
                                              & (F.col("load_id") == load_id))
            .select(*MARKET_HISTORY_COLUMNS))


def market_snapshot_load(spark: SparkSession, root: str, day=None,
                         history: str | None = None) -> DataFrame:
    """Load one day's stored snapshot into the market history (default: the latest day)."""
    use_utc(spark)
    lines = tables.market_csv_lines(spark, root)
    day = _day_text(day) if day else _latest_value(lines, snapshot_day_of_file(F.col("file_name")))
    history = history or os.path.join(run_folder(spark, "market_history"), "history")
    return load_snapshot_day(spark, lines, day, history)


def market_history_replace_day(spark: SparkSession, root: str, day=None,
                               history: str | None = None) -> DataFrame:
    """Build the history from every stored day, then reload ``day`` replacing its rows.

    All days load in one job (rejected days are left out, as a failed load leaves the
    history unchanged); the reload replaces the partition of its day at once.
    """
    use_utc(spark)
    lines = tables.market_csv_lines(spark, root)
    history = ReplaceableTable(history or os.path.join(run_folder(spark, "market_history"), "history"), ["day"])
    history.replace(history_rows(parse_snapshot_lines(lines), keyed_ids=False))
    day = _day_text(day) if day else _latest_value(lines, snapshot_day_of_file(F.col("file_name")))
    prefix = snapshot_folder_name(day) + "/"
    history.replace(history_rows(parse_snapshot_lines(lines.where(F.col("file_name").startswith(prefix))),
                                 keyed_ids=False))
    return history.read(spark).select(*MARKET_HISTORY_COLUMNS)


def market_collection(spark: SparkSession, root: str, day=None,
                      snapshot_root: str | None = None) -> DataFrame:
    """Turn one collection day's responses into the next day's CSV snapshot.

    The day's raw responses are stored first, so a retry re-reads them instead of fetching
    again.  Failed responses are counted by status and logged; the kept ones are flattened
    to one row per market and written as one headered CSV folder keyed for the next day.
    Returns the snapshot rows with their ``file_key``.
    """
    use_utc(spark)
    responses = tables.market_responses(spark, root)
    day = _day_text(day) if day else _latest_value(responses, F.to_date("fetched_at"))
    run = run_folder(spark, "market_collection")
    raw_path = os.path.join(run, "raw_responses")
    responses.where(F.to_date("fetched_at") == F.lit(day).cast("date")).write.parquet(raw_path)
    raw = spark.read.parquet(raw_path)
    rows, failed = collection_rows(raw, F.lit(day).cast("date"))
    for r in failure_report(failed).collect():
        log.warning("market collection %s: %d failed responses with status %s", day,
                    r["failures"], r["status"])
    out = rows.select("file_key", *MARKET_FIELDS)
    key = snapshot_folder_name((dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat())
    target_root = snapshot_root or os.path.join(run, "snapshots")
    ordered = rows.repartition("asset").sortWithinPartitions("asset", "fetched_at", "pos")
    write_snapshot_csv(ordered.select(*MARKET_FIELDS), target_root, key)
    return out


def daily_market_batch(spark: SparkSession, root: str, run_day=None,
                       snapshot_root: str | None = None,
                       history: str | None = None) -> DataFrame:
    """The daily entry point: collect day R into snapshot R + 1, then load snapshot R.

    Returns the history rows appended by the load; a rejected snapshot R raises
    :class:`SnapshotRejected` after the collection has been written.
    """
    use_utc(spark)
    responses = tables.market_responses(spark, root)
    run_day = _day_text(run_day) if run_day else _latest_value(responses, F.to_date("fetched_at"))
    market_collection(spark, root, run_day, snapshot_root).count()
    history = history or os.path.join(run_folder(spark, "market_history"), "history")
    return load_snapshot_day(spark, tables.market_csv_lines(spark, root), run_day, history)


# ---------------------------------------------------------------- checks


def market_csv_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per stored snapshot file: width errors and bad measures before loading."""
    use_utc(spark)
    return file_checks(parse_snapshot_lines(tables.market_csv_lines(spark, root)))


def market_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day and asset: attempts, last status, success and market count."""
    use_utc(spark)
    parsed = parse_responses(tables.market_responses(spark, root)) \
        .withColumn("fetch_day", F.to_date("fetched_at"))
    latest_first = F.struct(F.col("fetched_at"), (F.col("status") == 200).cast("int"))
    return parsed.groupBy("fetch_day", "asset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", latest_first).alias("last_status"),
        F.max(F.col("ok")).alias("ok"),
        F.max_by(F.size("data"), F.when(F.col("ok"), F.col("fetched_at"))).cast("long")
        .alias("markets"))


def snapshot_retention(spark: SparkSession, root: str, as_of_day=None,
                       keep_days: int = 7) -> DataFrame:
    """Lines of the stored snapshot files newer than ``as_of_day - keep_days``."""
    use_utc(spark)
    lines = tables.market_csv_lines(spark, root)
    file_day = snapshot_day_of_file(F.col("file_name"))
    as_of = date_param(as_of_day, latest(lines.select(file_day.alias("d")), "d"))
    return lines.where(file_day > F.date_sub(as_of, keep_days)) \
        .select("file_name", "line_no", "line")


# ---------------------------------------------------------------- analytics


def exchange_summary(spark: SparkSession, root: str, day=None,
                     asset: str | None = None) -> DataFrame:
    """Trailing 24-hour price and volume per exchange for one snapshot day (default latest)."""
    rows = _rows(spark, root)
    lines = tables.market_csv_lines(spark, root)
    d = date_param(day, latest(lines.select(snapshot_day_of_file(F.col("file_name"))
                                            .alias("d")), "d"))
    return ma.exchange_summary(rows, d, asset)


def cross_exchange_spread(spark: SparkSession, root: str) -> DataFrame:
    """USD price spread across exchanges per day and pair."""
    return ma.cross_exchange_spread(_rows(spark, root))


def exchange_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each exchange's share of the day's reported volume."""
    return ma.exchange_market_share(_rows(spark, root))


def exchange_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of reported volume per exchange and asset."""
    return ma.exchange_volume_trend(_rows(spark, root))


def volume_percent_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported volume shares against shares computed from the volumes."""
    return ma.volume_percent_check(_rows(spark, root))


def market_listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Markets listed or delisted between consecutive snapshot days."""
    return ma.listing_changes(_rows(spark, root))


def top_exchanges_per_asset(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k exchanges with the most reported volume per asset and day."""
    return ma.top_exchanges(_rows(spark, root), k)


def quote_currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Split of each asset's reported volume across quote currencies per day."""
    return ma.quote_currency_mix(_rows(spark, root))


def market_dominance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's share of all reported volume per day."""
    return ma.market_dominance(_rows(spark, root))


def conversion_graph_components(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Connected groups of assets linked by traded pairs on one snapshot day (default latest
    loaded day)."""
    work_root(spark)
    rows = _rows(spark, root)
    day = _day_text(day) if day else _latest_value(rows, F.col("day"))
    edges = ma.pair_edges(rows.where(F.col("day") == F.lit(day).cast("date")))
    return ma.component_table(ma.connected_components(edges))


def trade_vs_snapshot_volume(spark: SparkSession, root: str, day=None,
                             exchange: str = "kopex") -> DataFrame:
    """Reconcile the trade feed's USD volume with the snapshot's 24-hour volume.

    For snapshot day D (default: the latest stored day) and one exchange, the reported
    24-hour volume per asset is set against the feed's traded USD volume over the day before
    D.  Both sides are aggregated first, so the full outer join is between one row per asset.
    """
    from tickwright.operators.trades import valid_trades, with_notional
    rows = _rows(spark, root)
    lines = tables.market_csv_lines(spark, root)
    d = date_param(day, latest(lines.select(snapshot_day_of_file(F.col("file_name"))
                                            .alias("d")), "d"))
    snap = (rows.where((F.col("day") == d) & (F.col("exchange") == F.lit(exchange))
                       & F.col("base").isNotNull())
            .groupBy("base").agg(F.sum("volume_usd_24_hr").alias("snapshot_usd")))
    start = F.to_timestamp(F.date_sub(d, 1))
    trades = with_notional(valid_trades(tables.trade_messages(spark, root),
                                        ["exchange", "base", "volume", "price_usd"]))
    fed = (trades.where((F.col("exchange") == F.lit(exchange)) & F.col("base").isNotNull()
                        & (F.col("trade_time") >= start)
                        & (F.col("trade_time") < F.to_timestamp(d)))
           .groupBy("base").agg(F.sum("notional").alias("trade_usd")))
    both = snap.join(fed, "base", "full_outer")
    return both.select("base", "snapshot_usd", "trade_usd",
                       F.when(F.col("snapshot_usd") != 0, F.col("trade_usd")
                              / F.col("snapshot_usd")).alias("ratio"))


def load_snapshot_folder(spark: SparkSession, snapshot_root: str, day: str,
                         history: str) -> DataFrame:
    """Load a day's snapshot folder of CSV part files into the market history.

    The folder ``<snapshot_root>/<day>_markets.csv`` is read with the positional text
    schema (headers skipped whatever their names, nothing inferred); a line of other than
    eight fields rejects the day before anything is written.  Fields are typed by position,
    measures narrowed to 32-bit floats, and each row gets a random id and the day's midnight.
    Returns the appended rows.
    """
    from tickwright.functions.ids import random_uuid
    from tickwright.operators.markets import conform_markets, narrow_measures
    from tickwright.schemas import CORRUPT_FIELD
    from tickwright.sources.snapshots import read_market_snapshot
    use_utc(spark)
    raw = read_market_snapshot(spark, snapshot_root, day)
    # Select the fields with the corrupt-record column, as a raw CSV query may not read
    # that column alone.
    bad = raw.where(F.col(CORRUPT_FIELD).isNotNull()).select(*MARKET_FIELDS, CORRUPT_FIELD) \
        .limit(1).collect()
    if bad:
        raise SnapshotRejected(f"snapshot {day}: a line does not have {len(MARKET_FIELDS)} fields")
    load_id = uuid.uuid4().hex
    rows = (narrow_measures(conform_markets(raw.select(*MARKET_FIELDS)))
            .withColumn("uuid", random_uuid())
            .withColumn("timestamp", F.to_timestamp(F.lit(day)))
            .withColumn("day", F.lit(day).cast("date"))
            .withColumn("load_id", F.lit(load_id)))
    append_table(rows, history, ["day"])
    return (spark.read.parquet(history).where((F.col("day") == F.lit(day).cast("date"))
                                              & (F.col("load_id") == load_id))
            .select(*MARKET_HISTORY_COLUMNS))


def market_pipeline(spark: SparkSession, root: str, day: str, sink: str) -> DataFrame:
    """Load the snapshot folder of ``day`` below ``root`` into the history table ``sink``."""
    return load_snapshot_folder(spark, root, day, sink)
