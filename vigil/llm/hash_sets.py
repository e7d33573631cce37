"""Sets of hashes in tables of bits, which have the same size whatever is in them.

A set may hold hashes that nobody put in, so it serves to leave out what can't
matter, before an exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

SET_BITS = 1 << 27

# Bits in one value of bitmap_construct_agg.
_PAGE_BITS = 1 << 15


def hash_set(hashes: DataFrame, size: int = SET_BITS) -> np.ndarray:
    """``hashes`` (hash long) as a table of ``size`` bits, a power of two and 32,768 at
    least, put together from pages of 4 KB."""
    place = F.col("hash").bitwiseAND(size - 1)
    pages = (hashes.groupBy(F.shiftright(place, 15).alias("page"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(_PAGE_BITS - 1)).alias("bits")).collect())
    bits = np.zeros(size // 8, np.uint8)
    for page, content in pages:
        bits[page * _PAGE_BITS // 8:(page + 1) * _PAGE_BITS // 8] = np.frombuffer(content, np.uint8)
    return bits


def in_set(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in the set."""
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
