"""Prices through pairs and arbitrage against plain searches, on quotes made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from tickwright.operators import pairs

QUOTES = "quote_id long, quoted_at timestamp, exchange string, base string, quote string, price_quote double, " \
         "volume_usd_24_hr double, fee_percent double"


def _quotes(seed, assets=9, n=40):
    rng = random.Random(seed)
    worth = {f"a{i}": 10 ** rng.uniform(-3, 3) for i in range(assets)} | {"usd": 1.0}
    rows = []
    for i in range(n):
        base, quote = rng.choices([*worth], k=2)
        price = worth[base] / worth[quote] * rng.uniform(0.97, 1.03)
        at = dt.datetime(2024, 1, rng.choice([1, 2]), 0, rng.randrange(15))
        rows.append((i, at, rng.choice("xyz"), rng.choice([base, base, base.upper()]), quote,
                     rng.choice([price] * 12 + [None, 0.0]), rng.choice([5.0, 50.0, None, 0.0]), rng.choice([0.1, None])))
    return rows


def _latest(rows):
    """Usable quotes by (day, exchange, base, quote): price, volume, fee."""
    found = {}
    for i, at, exchange, base, quote, price, volume, fee in sorted(rows, key=lambda r: (r[1], r[0])):
        if price and base.lower() != quote:
            found[at.date(), exchange, base.lower(), quote] = (price, volume or 0.0, (fee or 0.0) / 100)
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prices_spread_from_the_peg(spark, seed):
    rows = _quotes(seed, n=24)
    pegged = spark.createDataFrame([("usd",)], "asset_id string")
    got = pairs.usd_prices(pairs.market_quotes(spark.createDataFrame(rows, QUOTES)), pegged).collect()
    links = {}
    for (day, _, base, quote), (price, volume, _) in _latest(rows).items():
        links.setdefault((day, base, quote), []).append((price, volume))
        links.setdefault((day, quote, base), []).append((1 / price, volume))

    def mean(pairs):
        total = sum(v for _, v in pairs)
        return sum(p * v for p, v in pairs) / total if total else sum(p for p, _ in pairs) / len(pairs)

    want = {}
    for day in {k[0] for k in links}:
        near = {a for d, a, _ in links if d == day}
        price, distance = {"usd": 1.0} if "usd" in near else {}, {"usd": 0}
        fresh = dict(price)
        while fresh:
            reached = {}
            for (d, a, via), quotes in links.items():
                if d == day and a not in price and via in fresh:
                    reached.setdefault(a, []).append((mean(quotes) * fresh[via], sum(v for _, v in quotes)))
            step = max(distance[a] for a in fresh) + 1
            fresh = {a: mean(p) for a, p in reached.items()}
            price |= fresh
            distance |= {a: step for a in fresh}
        want |= {(day, a): (price.get(a), distance[a] if a in price else None) for a in near}
    assert {(r.day, r.asset): r.pairs for r in got} == {k: d for k, (_, d) in want.items()}
    assert all(r.usd_price == pytest.approx(want[r.day, r.asset][0], rel=1e-9) for r in got if r.usd_price is not None)


@pytest.mark.parametrize("length", [2, 4])
def test_cycles_match_brute_force(spark, length):
    rows = _quotes(8, assets=6, n=50)
    quotes = pairs.market_quotes(spark.createDataFrame(rows, QUOTES))
    values = pairs.usd_prices(quotes, spark.createDataFrame([("usd",)], "asset_id string"))
    got = pairs.profitable_cycles(pairs.best_conversions(quotes), values, length).collect()
    rate = {}
    for (day, _, base, quote), (price, _, fee) in _latest(rows).items():
        for a, b, p in ((base, quote, price), (quote, base, 1 / price)):
            rate[day, a, b] = max(rate.get((day, a, b), 0), p * (1 - fee))
    want = {}
    for day in {k[0] for k in rate}:
        nodes = sorted({k[1] for k in rate if k[0] == day})
        for n in range(2, length + 1):
            for cycle in itertools.permutations(nodes, n):
                product = 1.0
                for a, b in zip(cycle, cycle[1:] + cycle[:1]):
                    product *= rate.get((day, a, b), 0)
                if cycle[0] == min(cycle) and product > 1 + 1e-9:
                    want[day, cycle] = product
    assert len(got) == len(want) > 5
    assert all(r["product"] == pytest.approx(want[r.day, tuple(r.assets)]) for r in got)
    assert all(len(r.exchanges) == len(r.assets) for r in got)
