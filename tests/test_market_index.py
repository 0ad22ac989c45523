"""The market index against a basket kept in a loop, on prices made up for the test."""

import datetime as dt
import random

import pytest

from tickwright.operators.index import market_index

T0 = dt.datetime(2024, 1, 1)


def _basket(ticks, volumes):
    units, levels = {}, {}
    last = {}
    for hour in range(24 * 8):
        at = T0 + dt.timedelta(hours=hour)
        if hour % 24 == 0:
            today = {b: v for (day, b), v in volumes.items() if day == at.date() and v and v > 0 and b in last}
            if today:
                value = sum(n * last[b] for b, n in units.items()) if units else 100.0
                units = {b: value * v / sum(today.values()) / last[b] for b, v in today.items()}
        new = [(t, b, p) for t, b, p in ticks if at <= t < at + dt.timedelta(hours=1)]
        for _, b, p in sorted(new):
            last[b] = p
        if new and units:
            levels[at] = (sum(n * last[b] for b, n in units.items()), len(units))
    return levels


@pytest.mark.parametrize("seed", [1, 2])
def test_index_follows_the_basket(spark, seed):
    rng = random.Random(seed)
    ticks = [(T0 + dt.timedelta(minutes=rng.randrange(60 * 24 * 7)), rng.choice("aabc"), rng.uniform(1, 9)) for _ in range(260)]
    ticks = [t for t in {(t, b): (t, b, p) for t, b, p in ticks}.values() if t[1] != "c" or t[0] > T0 + dt.timedelta(days=3)]
    ticks.append((T0 + dt.timedelta(days=2), "a", 5.5))
    volumes = {((T0 + dt.timedelta(days=d)).date(), b): rng.choice([0.0, None, 3.0, 8.0, 20.0])
               for d in (0, 1, 2, 4, 5, 6) for b in "abcx"}
    frame = spark.createDataFrame([(0, i, 0, b, t, p) for i, (t, b, p) in enumerate(sorted(ticks))],
                                  "partition int, offset long, pos int, base string, tick_time timestamp, price double")
    table = spark.createDataFrame([(day, b, v) for (day, b), v in volumes.items()], "day date, base string, volume double")
    got = {r.hour_start: (r.level, r.assets) for r in market_index(frame, table).collect()}
    want = _basket(sorted(set(ticks)), volumes)
    assert set(got) == set(want) and len(want) > 50
    assert all(got[h] == pytest.approx(want[h]) for h in want)
