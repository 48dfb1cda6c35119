"""Bit filters of a bounded size, built by Spark and tested inside tasks.

A filter answers "is this 64-bit key possibly in the set?". It errs only towards
yes, so users of a filter still confirm each hit exactly. Its size follows the
number of keys up to a fixed bound; beyond it, more keys are confirmed in vain
but no result changes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 29  # 64 MB
BUCKET_BYTES = 4096  # of one bitmap made by bitmap_construct_agg


def filter_bits(keys: int, per_key: int = 16, most: int = MAX_BITS) -> int:
    """Size of a filter for so many keys: a power of two from 2**15 to ``most`` bits."""
    return min(most, 1 << max(15, (max(1, keys) * per_key - 1).bit_length()))


def build_filter(keys: DataFrame, column: str, count: int) -> np.ndarray:
    """Filter bytes over the BIGINT ``column`` of ``keys``, about ``count`` rows."""
    bits = filter_bits(count)
    cell = F.col(column).bitwiseAND(F.lit(bits - 1)) + 1
    maps = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(cell).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    )
    out = np.zeros(bits // 8, np.uint8)
    for row in maps.toLocalIterator():  # at most bits / 8 bytes in all
        at = (row.bucket - 1) * BUCKET_BYTES
        out[at : at + BUCKET_BYTES] = np.frombuffer(row.bits, np.uint8)
    return out


def possibly_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the filter."""
    cell = keys & np.uint64(len(table) * 8 - 1)
    return (table[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
