"""The graph of quoted pairs: assets are its nodes, and a quote links two of them at a rate.

Quotes are reduced to one rate per day and pair of assets first, so the steps over the graph handle
as many rows as there are linked assets, however many exchanges and quotes there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwright.operators.sequence import materialize


#: Gains up to this share are rounding.
ROUNDING = 1e-9


def market_quotes(quotes: DataFrame) -> DataFrame:
    """The latest usable quote of every market and day: day, exchange, base, quote, price, volume, fee.

    Asset ids are compared in lower case.  Quotes without a positive, finite price and assets quoted
    in themselves are left out; a missing volume or fee counts as 0.
    """
    price = F.col("price_quote")
    rows = quotes.select(
        F.to_date("quoted_at").alias("day"), "exchange", F.lower("base").alias("base"), F.lower("quote").alias("quote"),
        F.struct("quoted_at", "quote_id", price.alias("price"),
                 F.greatest(F.coalesce("volume_usd_24_hr", F.lit(0.0)), F.lit(0.0)).alias("volume"),
                 (F.coalesce("fee_percent", F.lit(0.0)) / 100).alias("fee")).alias("q")
    ).where((price > 0) & (price < float("inf")) & (F.col("base") != F.col("quote")))
    latest = rows.groupBy("day", "exchange", "base", "quote").agg(F.max("q").alias("q"))
    return latest.select("day", "exchange", "base", "quote", "q.price", "q.volume", "q.fee")


def both_ways(quotes: DataFrame) -> DataFrame:
    """Each market as two conversions: one ``source`` gives ``rate`` units of ``target`` before the fee."""
    ways = F.array(F.struct(F.col("base").alias("source"), F.col("quote").alias("target"), F.col("price").alias("rate")),
                   F.struct(F.col("quote").alias("source"), F.col("base").alias("target"), (1 / F.col("price")).alias("rate")))
    return quotes.select("day", "exchange", "volume", "fee", F.inline(ways))


def usd_prices(quotes: DataFrame, pegged: DataFrame) -> DataFrame:
    """A USD price for every asset that a chain of pairs links to a dollar-pegged one, per day.

    ``pegged`` has ``asset_id``; those assets cost 1.  Prices spread in rounds: an asset gets its price in
    the first round in which one of its pairs leads to a priced asset, as the average over these
    pairs weighted by their volume (plain if none reports any).  ``pairs`` is the number of pairs from
    the peg and ``links`` that of priced neighbours used.  Assets without such a chain have a null price.
    """
    weighted = F.sum(F.col("rate") * F.col("volume")) / F.when(F.sum("volume") > 0, F.sum("volume"))
    links = materialize(both_ways(quotes).groupBy("day", "source", "target").agg(
        F.coalesce(weighted, F.avg("rate")).alias("rate"), F.sum("volume").alias("volume")))
    assets = links.select("day", F.col("source").alias("asset")).distinct()
    costs = pegged.select(F.lower("asset_id").alias("asset")).distinct()
    newest = materialize(assets.join(costs, "asset", "left_semi").select(
        "day", "asset", F.lit(1.0).alias("usd_price"), F.lit(0).alias("pairs"), F.lit(0).cast("long").alias("links")))
    priced = newest
    while not newest.isEmpty():
        known = priced.select("day", F.col("asset").alias("source"))
        value = F.col("rate") * F.col("usd_price")
        weighted = F.sum(value * F.col("volume")) / F.when(F.sum("volume") > 0, F.sum("volume"))
        newest = materialize(
            links.join(newest.select("day", F.col("asset").alias("target"), "usd_price", "pairs"), ["day", "target"])
            .join(known, ["day", "source"], "left_anti").groupBy("day", F.col("source").alias("asset"))
            .agg(F.coalesce(weighted, F.avg(value)).alias("usd_price"), (F.max("pairs") + 1).alias("pairs"),
                 F.count("*").alias("links")))
        priced = materialize(priced.unionByName(newest))
    return assets.join(priced, ["day", "asset"], "left")


def best_conversions(quotes: DataFrame) -> DataFrame:
    """The best rate after fees per day and pair of assets, with the exchange that offers it."""
    net = F.struct((F.col("rate") * (1 - F.col("fee"))).alias("rate"), "exchange")
    best = both_ways(quotes).groupBy("day", "source", "target").agg(F.max(net).alias("best"))
    return best.select("day", "source", "target", "best.rate", "best.exchange").where("rate > 0")


def profitable_cycles(conversions: DataFrame, values: DataFrame, max_length: int = 3) -> DataFrame:
    """Cycles of 2 to ``max_length`` conversions that return more than they take, each once.

    A profitable cycle can be entered so that every part of it from there on is a gain.  Only such
    paths are followed.  Rates are first put in terms of ``values`` (day, asset, usd_price), which
    cancel out around a cycle but leave few single conversions that gain, so few paths are started.
    ``assets`` lists the cycle from its smallest asset, ``exchanges`` where each conversion is made, and
    ``product`` is what one unit becomes.
    """
    def value(column):
        return values.where("usd_price > 0").select(
            "day", F.col("asset").alias(column), F.col("usd_price").alias(f"{column}_usd"))

    legs = (conversions.join(value("source"), ["day", "source"], "left").join(value("target"), ["day", "target"], "left")
            .select("day", "source", "target", "exchange", "rate",
                    (F.col("rate") * F.coalesce("target_usd", F.lit(1.0)) / F.coalesce("source_usd", F.lit(1.0))).alias("gain")))
    legs = materialize(legs)
    paths = legs.where(F.col("gain") > 1 - ROUNDING).select(
        "day", F.col("source").alias("start"), F.col("target").alias("end"), F.array("source", "target").alias("assets"),
        F.array("exchange").alias("exchanges"), F.col("rate").alias("product"), "gain")
    step = legs.select("day", F.col("source").alias("end"), F.col("target").alias("next"),
                       F.col("exchange").alias("at"), F.col("rate").alias("leg_rate"), F.col("gain").alias("leg_gain"))
    found = None
    for length in range(2, max_length + 1):
        longer = (paths.join(step, ["day", "end"]).where(F.col("gain") * F.col("leg_gain") > 1 - ROUNDING)
                  .select("day", "start", F.col("next").alias("end"), "assets",
                          F.array_append("exchanges", F.col("at")).alias("exchanges"),
                          (F.col("product") * F.col("leg_rate")).alias("product"),
                          (F.col("gain") * F.col("leg_gain")).alias("gain")))
        longer = materialize(longer.where((F.col("start") == F.col("end")) | ~F.array_contains("assets", F.col("end"))))
        closed = longer.where((F.col("start") == F.col("end")) & (F.col("product") > 1 + ROUNDING)).select("day", "assets", "exchanges", "product")
        found = closed if found is None else found.unionByName(closed)
        paths = longer.where("start != end").withColumn("assets", F.array_append("assets", F.col("end")))

    def turned(column):
        first = F.array_position("assets", F.array_min("assets")).cast("int")
        rest = F.size(column)
        return F.concat(F.slice(column, first, rest), F.slice(column, F.lit(1), first - 1))

    cycles = found.select("day", turned("assets").alias("assets"), turned("exchanges").alias("exchanges"), "product")
    return cycles.groupBy("day", "assets").agg(F.min("exchanges").alias("exchanges"), F.min("product").alias("product"))
