"""Price feed: one tick per entry of each price message."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwright.functions.payload import finite_number, parse_price_map, payload_text

TICK_KEY = ["partition", "offset", "pos"]
# Order of ticks in time: received_at, then the message key and the entry position.
TICK_ORDER = ["tick_time", "partition", "offset", "pos"]


def explode_prices(messages: DataFrame) -> DataFrame:
    """One row per entry of each price message, with its 0-based position.

    Output: the message columns (without ``value``), ``pos``, ``base`` (the key exactly as
    sent) and ``price_text`` (the value as text).  A message that is not a JSON object, or
    an empty object, gives no rows.  The outer explode keeps the optimizer from parsing each
    payload again in a filter on the size of the map.
    """
    keep = [c for c in messages.columns if c != "value"]
    text = messages.select(*keep, payload_text(F.col("value")).alias("_t"))
    return (text.select(*keep, parse_price_map(F.col("_t")).alias("_m"))
            .select(*keep, F.posexplode_outer("_m").alias("pos", "base", "price_text"))
            .where(F.col("pos").isNotNull()))


def price_ticks(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Ticks of distinct messages: partition, offset, pos, base, price_text, tick_time.

    ``tick_time`` is the broker receive time; the price feed carries no event time.
    Re-delivered copies are identical, so a distinct over the ticks is exact; it reuses an
    existing partitioning on the message key.
    """
    ticks = (explode_prices(messages.select("partition", "offset", "received_at", "value"))
             .select("partition", "offset", "pos", "base", "price_text",
                     F.col("received_at").alias("tick_time")))
    return ticks.distinct() if dedupe else ticks


def usable_ticks(ticks: DataFrame, positive: bool = False) -> DataFrame:
    """Ticks whose price text reads as a finite number, with ``price`` as a double."""
    out = ticks.withColumn("price", finite_number(F.col("price_text"))).where(
        F.col("price").isNotNull())
    return out.where(F.col("price") > 0) if positive else out


def select_feed(df: DataFrame, assets: DataFrame | list[str] | None = None,
                column: str = "base") -> DataFrame:
    """Limit rows to an asset universe (exact, case-sensitive match).

    ``assets`` is a list of ids or a DataFrame with an ``asset_id`` column, such as the
    tracked rows of the asset listing; ``None`` keeps all rows.  A DataFrame universe is
    applied with a left-semi join, which Spark broadcasts when the listing is small.
    """
    if assets is None:
        return df
    if isinstance(assets, list):
        return df.where(F.col(column).isin(assets))
    universe = assets.select(F.col("asset_id").alias("_asset")).distinct()
    return df.join(universe, F.col(column) == F.col("_asset"), "left_semi")


def tracked_assets(listing: DataFrame) -> DataFrame:
    """Rows of the asset listing flagged as tracked."""
    return listing.where(F.col("tracked"))
