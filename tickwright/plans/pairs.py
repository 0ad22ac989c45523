"""Jobs over the daily quotes of trading pairs: prices through other assets, and arbitrage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.operators import pairs
from tickwright.operators.sequence import materialize
from tickwright.session import use_utc
from tickwright.sources.tables import read_table


def _quotes(spark: SparkSession, root: str, day) -> DataFrame:
    use_utc(spark)
    quotes = pairs.market_quotes(read_table(spark, root, "pair_quotes"))
    return materialize(quotes if day is None else quotes.where(F.col("day") == F.to_date(F.lit(str(day)))))


def _pegged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_pegs").where("peg = 'USD'")


def usd_price_via_pairs(spark: SparkSession, root: str, day=None) -> DataFrame:
    """What every quoted asset costs in USD, through as few pairs as possible (default: every day).

    Most small assets are never quoted in dollars.  Their price follows from what they are quoted in,
    up to an asset whose value is pegged to the dollar.
    """
    prices = pairs.usd_prices(_quotes(spark, root, day), _pegged(spark, root))
    return prices.select("day", "asset", "usd_price", "pairs", "links")


def arbitrage_cycles(spark: SparkSession, root: str, day=None, max_length: int = 3) -> DataFrame:
    """Round trips through up to ``max_length`` pairs that end with more than they began, after fees.

    Every pair is traded where its rate is best; ``gain_pct`` is the profit of one round.
    """
    quotes = _quotes(spark, root, day)
    values = pairs.usd_prices(quotes, _pegged(spark, root))
    cycles = pairs.profitable_cycles(pairs.best_conversions(quotes), values, max_length)
    return cycles.select("day", F.size("assets").alias("length"), "assets", "exchanges",
                         ((F.col("product") - 1) * 100).alias("gain_pct"))
