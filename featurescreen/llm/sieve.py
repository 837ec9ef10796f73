"""Bitmaps of fixed size that tell tasks which hashes can't be in a table.

A sieve never misses a key of its table. It may let others pass, the more the fuller it is, so an
exact join has to follow; its size doesn't depend on the table, so it can be sent to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Sieve:
    """The bits of all ``key`` values (64-bit hashes) of a table, two for each, among ``2 ** size``."""

    def __init__(self, keys: DataFrame, size: int = 24):
        self.mask = (1 << size) - 1
        places = F.array(*(F.shiftright("key", shift).bitwiseAND(F.lit(self.mask)) for shift in (0, 32)))
        cells = keys.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell"))
        found = cells.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(1 << (size - 6), np.int64)
        self.bits[found["cell"].to_numpy()] = found["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the unsigned 64-bit keys may be in the table."""
        bits, out = self.bits.view(np.uint64), True
        for shift in (0, 32):
            place = (keys >> np.uint64(shift)) & np.uint64(self.mask)
            out = out & ((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
        return out
