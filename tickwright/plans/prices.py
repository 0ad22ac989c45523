"""Jobs over the price topic: current prices, trends, indicators and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.operators import price_analytics as pa
from tickwright.operators.markets import snapshot_rows
from tickwright.operators.prices import price_ticks, select_feed, tracked_assets, usable_ticks
from tickwright.operators.sequence import materialize
from tickwright.plans.params import latest, timestamp_param
from tickwright.session import use_utc
from tickwright.sources import tables


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return price_ticks(tables.price_messages(spark, root))


def _tracked(spark: SparkSession, root: str) -> DataFrame:
    return tracked_assets(tables.coin_assets(spark, root))


def feed_selection(spark: SparkSession, root: str, assets: list[str] | None = None) -> DataFrame:
    """Price ticks of the tracked asset universe (or of ``assets`` when given)."""
    ticks = _ticks(spark, root)
    universe = assets if assets is not None else _tracked(spark, root)
    return select_feed(ticks, universe)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """The current price of every asset in the price feed."""
    return pa.latest_prices(usable_ticks(_ticks(spark, root)))


def price_movement(spark: SparkSession, root: str, asset: str | None = None,
                   width: str = "1 minute") -> DataFrame:
    """Last price per bucket and its change from the previous non-empty bucket."""
    return pa.price_movement(usable_ticks(_ticks(spark, root)), asset, width)


def price_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Ticks where an asset's price actually changed."""
    return pa.change_points(usable_ticks(_ticks(spark, root)))


def price_spikes(spark: SparkSession, root: str, threshold_pct: float = 5.0) -> DataFrame:
    """Ticks that jump by more than ``threshold_pct`` from the previous tick."""
    return pa.spikes(usable_ticks(_ticks(spark, root)), threshold_pct)


def price_feed_gaps(spark: SparkSession, root: str, threshold_seconds: float = 300) -> DataFrame:
    """Periods where a tracked asset received no tick for longer than the threshold."""
    ticks = select_feed(_ticks(spark, root), _tracked(spark, root))
    return pa.feed_gaps(ticks, threshold_seconds)


def price_gap_filled_series(spark: SparkSession, root: str) -> DataFrame:
    """A complete minute series per tracked asset, carrying the last price forward."""
    ticks = usable_ticks(select_feed(_ticks(spark, root), _tracked(spark, root)))
    return pa.gap_filled_minutes(ticks)


def realized_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily realized volatility per asset from minute closes."""
    return pa.realized_volatility(usable_ticks(_ticks(spark, root)))


def ewma_price(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of minute closes."""
    return pa.ewma(usable_ticks(_ticks(spark, root)), alpha)


def moving_average_crossover(spark: SparkSession, root: str) -> DataFrame:
    """Hours where the 6-hour average of closes crosses the 24-hour one."""
    return pa.moving_average_crossover(usable_ticks(_ticks(spark, root)))


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What trading each asset on its moving-average crossovers would have earned, against holding it."""
    return pa.backtest(pa.hourly_signals(usable_ticks(_ticks(spark, root))))


def rsi_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The 14-hour relative strength index per asset."""
    return pa.rsi(usable_ticks(_ticks(spark, root)))


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlation of hourly returns among the tracked assets."""
    tracked = _tracked(spark, root)
    ticks = usable_ticks(select_feed(_ticks(spark, root), tracked))
    return pa.return_correlation(materialize(pa.hourly_returns(ticks)), tracked)


def top_movers_24h(spark: SparkSession, root: str, as_of=None, k: int = 5) -> DataFrame:
    """The k biggest gainers and losers over the 24 hours up to ``as_of`` (default: the
    last broker time of the price topic)."""
    ticks = usable_ticks(_ticks(spark, root))
    messages = tables.price_messages(spark, root)
    return pa.top_movers(ticks, timestamp_param(as_of, latest(messages, "received_at")), k)


def stale_assets_as_of(spark: SparkSession, root: str, as_of=None,
                       max_age_seconds: float = 300) -> DataFrame:
    """Tracked assets whose latest usable price is missing or older than the limit."""
    use_utc(spark)
    messages = tables.price_messages(spark, root)
    ticks = usable_ticks(price_ticks(messages))
    at = timestamp_param(as_of, latest(messages, "received_at"))
    return pa.stale_assets(ticks, _tracked(spark, root), at, max_age_seconds)


def price_vs_snapshot_price(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's snapshot USD price against the last feed price before the snapshot."""
    ticks = usable_ticks(_ticks(spark, root))
    rows = snapshot_rows(tables.market_csv_lines(spark, root))
    both = F.col("volume_usd_24_hr").isNotNull() & F.col("price_usd").isNotNull()
    snap = (rows.where(both).groupBy("day", "base")
            .agg(F.try_divide(F.sum(F.col("volume_usd_24_hr") * F.col("price_usd")),
                              F.sum("volume_usd_24_hr")).alias("snapshot_price"))
            .where(F.col("snapshot_price").isNotNull() & F.col("base").isNotNull()))
    points = snap.select("base", F.to_timestamp("day").alias("at"))
    feed = pa.feed_price_before(points, ticks)
    out = snap.withColumn("at", F.to_timestamp("day")).join(feed, ["base", "at"], "left")
    return out.select("day", "base", "snapshot_price", "feed_price",
                      F.when(F.col("feed_price") != 0, F.lit(100.0) * (
                          F.col("snapshot_price") - F.col("feed_price")) / F.col("feed_price"))
                      .alias("deviation_pct"))


def asset_return_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group assets whose hourly return series have a similar shape (k-means)."""
    from tickwright.operators.clustering import cluster_assets, return_shape_vectors
    returns = pa.hourly_returns(usable_ticks(_ticks(spark, root)))
    return cluster_assets(return_shape_vectors(returns), k, seed)
