"""Jobs over the trade topic: dashboard panels, distributions and trade-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.operators import trade_analytics as ta
from tickwright.operators.prices import price_ticks, usable_ticks
from tickwright.operators.trades import valid_trades
from tickwright.plans.params import latest, timestamp_param
from tickwright.session import use_utc
from tickwright.sources import tables


def _trades(spark: SparkSession, root: str, columns=None) -> DataFrame:
    use_utc(spark)
    return valid_trades(tables.trade_messages(spark, root), columns)


def asset_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct traded assets for the asset picker."""
    return ta.list_assets(_trades(spark, root, ["base"]))


def trade_volume(spark: SparkSession, root: str, asset: str | None = None,
                 width: str = "1 minute") -> DataFrame:
    """Trade count and buy, sell and total volume per asset and time bucket."""
    trades = _trades(spark, root, ["base", "direction", "volume"])
    return ta.trade_volume(trades, asset, width)


def recent_trades(spark: SparkSession, root: str, asset: str | None = None,
                  k: int = 10) -> DataFrame:
    """The latest k buys and latest k sells per asset."""
    trades = _trades(spark, root, ["base", "direction", "price", "volume", "price_usd"])
    return ta.recent_trades(trades, asset, k)


def buy_sell_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly buy against sell USD volume per asset."""
    return ta.buy_sell_imbalance(_trades(spark, root, ["base", "direction", "volume",
                                                        "price_usd"]))


def cumulative_volume_delta(spark: SparkSession, root: str) -> DataFrame:
    """Running buy-minus-sell volume per asset, hour by hour."""
    return ta.cumulative_volume_delta(_trades(spark, root, ["base", "direction", "volume"]))


def trade_ohlcv(spark: SparkSession, root: str, width: str = "1 hour") -> DataFrame:
    """Candles per asset pair and bucket."""
    return ta.trade_ohlcv(_trades(spark, root, ["base", "quote", "price", "volume"]), width)


def asset_overview_24h(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One summary row per asset for the 24 hours up to ``as_of`` (default: last trade).

    The default ``as_of`` is a scalar subquery over the same de-duplicated trades, so
    Spark can share that work between the subquery and the window.
    """
    trades = _trades(spark, root, ["base", "direction", "volume", "price_usd"])
    return ta.asset_overview(trades, timestamp_param(as_of, latest(trades, "trade_time")))


def volume_leaders_24h(spark: SparkSession, root: str, as_of=None, k: int = 10) -> DataFrame:
    """The k assets with the most USD volume in the 24 hours up to ``as_of``."""
    trades = _trades(spark, root, ["base", "volume", "price_usd"])
    return ta.volume_leaders(trades, timestamp_param(as_of, latest(trades, "trade_time")), k)


def trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of USD trade size per asset."""
    return ta.trade_size_quantiles(_trades(spark, root, ["base", "volume", "price_usd"]))


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of feed delay per topic partition."""
    return ta.arrival_lag_quantiles(_trades(spark, root, ["received_at"]))


def distinct_assets_hourly_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct assets traded per hour."""
    return ta.distinct_assets_hourly(_trades(spark, root, ["base"]))


def heavy_hitter_assets(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Assets with at least ``share`` of a day's trades."""
    return ta.heavy_hitters(_trades(spark, root, ["base"]), share)


def stratified_trade_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A reproducible per-asset sample of trades."""
    return ta.stratified_sample(_trades(spark, root, ["base", "price", "volume"]), fraction,
                                seed)


def trade_direction_streaks(spark: SparkSession, root: str, min_trades: int = 10) -> DataFrame:
    """Runs of at least ``min_trades`` consecutive same-side trades per asset."""
    return ta.direction_streaks(_trades(spark, root, ["base", "direction"]), min_trades)


def trade_price_outliers(spark: SparkSession, root: str, threshold_pct: float = 10.0) -> DataFrame:
    """Trades far from the median USD price of their asset and minute."""
    return ta.price_outliers(_trades(spark, root, ["base", "price_usd"]), threshold_pct)


def volume_spikes_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose USD volume is far above the asset's trailing day."""
    return ta.volume_spikes(_trades(spark, root, ["base", "volume", "price_usd"]))


def late_trade_report(spark: SparkSession, root: str, threshold_seconds: float = 60) -> DataFrame:
    """Trades that reached the broker more than ``threshold_seconds`` after they happened."""
    return ta.late_trades(_trades(spark, root, ["received_at", "base"]), threshold_seconds)


def trade_payload_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Trades sent more than once under different offsets, collapsed with a copy count."""
    use_utc(spark)
    from tickwright.operators.trades import parse_trades
    parsed = (parse_trades(tables.trade_messages(spark, root), keep_value=True)
              .where(F.col("is_valid"))
              .select("partition", "offset", "received_at", "value", "base",
                      F.col("timestamp").alias("trade_time"))
              .distinct())
    return ta.payload_copies(parsed)


def trades_with_assets(spark: SparkSession, root: str) -> DataFrame:
    """Trades enriched with the asset listing."""
    trades = _trades(spark, root, ["base"])
    return ta.with_assets(trades, tables.coin_assets(spark, root))


def trade_price_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each trade with the latest price feed tick at or before it and the deviation."""
    trades = _trades(spark, root, ["base", "price_usd"])
    ticks = usable_ticks(price_ticks(tables.price_messages(spark, root)))
    return ta.price_asof(trades, ticks)


def trade_usd_price_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with a USD price: the one that was sent, else one derived from its quote asset."""
    trades = _trades(spark, root, ["base", "quote", "price", "price_usd"])
    return ta.fill_usd_prices(trades, usable_ticks(price_ticks(tables.price_messages(spark, root))))


def large_trade_aftermath(spark: SparkSession, root: str, min_usd: float = 10_000.0) -> DataFrame:
    """How the price moves 1 to 60 minutes after trades of at least ``min_usd``."""
    trades = _trades(spark, root, ["base", "direction", "volume", "price_usd"])
    ticks = usable_ticks(price_ticks(tables.price_messages(spark, root)), positive=True)
    return ta.large_trade_aftermath(trades, ticks, min_usd)


def trade_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per trade: how unusual its size, price and timing are for its asset."""
    return ta.anomaly_scores(_trades(spark, root, ["base", "volume", "price_usd"]))
