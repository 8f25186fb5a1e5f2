"""Fixed-size bitmaps that remember which keys of a table matter.

A key sets one of ``MARK_BITS`` bits, so the bitmap stays small enough to
broadcast however many keys there are. A key that was never marked may find its
bit set; callers treat a set bit as "look closer", never as an answer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK_BITS = 1 << 25
# Bits that bitmap_construct_agg() keeps in one value.
_PAGE_BITS = 32768


def _slot(key: Column) -> Column:
    return key.bitwiseAND(F.lit(MARK_BITS - 1))


def mark(keys: DataFrame, key: str) -> DataFrame:
    """The bitmap of a column of 64-bit hashes, in at most ``MARK_BITS / 32768`` pages of 4 kB."""
    slot = _slot(F.col(key))
    return keys.groupBy((slot / _PAGE_BITS).cast("int").alias("__page")).agg(F.bitmap_construct_agg((slot % _PAGE_BITS).cast("long")).alias("__bits"))


def is_marked(rows: DataFrame, key: str, pages: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: whether the hash in ``key`` finds its bit set. Rows are not shuffled."""
    slot = _slot(F.col(key))
    place = (slot % _PAGE_BITS).cast("int")
    octet = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("__at", (slot / _PAGE_BITS).cast("int")).join(F.broadcast(pages), F.col("__at") == F.col("__page"), "left")
    return joined.withColumn(name, F.coalesce(F.getbit(octet, place % 8) == 1, F.lit(False))).drop("__at", "__page", "__bits")


def as_array(pages: DataFrame) -> np.ndarray:
    """The whole bitmap as bytes, for tasks that test many hashes at once with ``marked_in``."""
    bits = np.zeros((MARK_BITS // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    for page, octets in pages.collect():
        bits[page] = np.frombuffer(octets, np.uint8)
    return bits.ravel()


def marked_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(MARK_BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
