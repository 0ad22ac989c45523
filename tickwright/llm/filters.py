"""A filter of fixed size that tells tasks which 64-bit keys may occur in a table.

It lets a scan drop most rows that cannot match before they are shuffled.  Its size does not
depend on the data.  With more keys than it can tell apart it lets more rows pass, but it never
drops a row that matches, so an exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Base-2 logarithm of the filter's bits: 8 MB, under 2% false positives up to 5 million keys.
FILTER_BITS = 26


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The filter over the non-null values of a long column, as 64-bit words."""
    shift = 64 - FILTER_BITS
    key = F.col(column)
    spots = F.array(F.shiftrightunsigned(key, shift),
                    key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))
    spot = keys.where(key.isNotNull()).select(F.explode(spots).alias("spot"))
    words = (spot.select(F.shiftright("spot", 6).cast("int").alias("word"),
                         F.expr("shiftleft(1L, cast(spot & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits"))).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key, whether it may be in the filter."""
    def bit(spot):
        return (table[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1

    found = bit(keys >> np.uint64(64 - FILTER_BITS))
    at = np.flatnonzero(found)
    found[at] = bit(keys[at] & np.uint64((1 << FILTER_BITS) - 1))
    return found
